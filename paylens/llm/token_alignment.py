"""Aligning the tokens of two tokenizers, and how often the corpus links each pair of token ids.

``align_tokens`` lays the tokens of tokenizers A and B over each text's bytes.
Where tokens of both end together, the text is cut into groups; tokens whose
bytes overlap are linked.  Neither tokenizer joins text across a single space
between two words, so each distinct word is aligned once and then looked up.

``count_links`` counts pairs of linked ids over all texts by an external merge.
Each task adds up the pairs of its texts and files them by B id into sorted,
zstd-compressed runs, spilling whenever it holds many.  A task per range of B
ids merges the runs through a heap, one B id after the other, so it knows each
pair's count and the id's highest one as it goes, and returns them to the runs
as it finishes their pieces.  Hot ids cost one entry a run, not one a text.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .byte_level import byte_level_encoding
from .exchange import partitions
from .text import mix, text_blocks

SAFE = re.compile(r"(?<=\S)(?= \S)")
CACHED_WORDS = 400_000
JOINED_WORDS = 256
HELD_PAIRS = 4_000_000
PIECE_PAIRS = 16_384


class WordAligner:
    """Alignments of words, each with a space before it; ``UNSAFE`` words are only looked up with what surrounds them."""

    UNSAFE, UNEQUAL = -1, 0

    def __init__(self, a_path: str, b_path: str):
        import sentencepiece

        self.a = byte_level_encoding(a_path)
        if self.a is None:
            raise ValueError(f"not a plain byte-level tokenizer: {a_path}")
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        a_tokens = [b""] * self.a.n_vocab
        for token, number in self.a._mergeable_ranks.items():
            a_tokens[number] = token
        pieces = range(self.b.get_piece_size())
        self.b_tokens = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self.a_size, self.b_size = (np.array([len(token) for token in tokens]) for tokens in (a_tokens, self.b_tokens))
        self.ids = max(len(a_tokens), len(pieces))
        self.written = [f"{i}{end}" for end in ",|;" for i in range(self.ids)]
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.apart: dict[str, int] = {}
        # The first entry stands for words whose tokens don't give back their bytes.
        self.sizes, self.links, self.groups = [np.zeros((1, 3), np.int64)], [b""], [""]

    def _align(self, words: list[str], joined: bool) -> list[int]:
        """Align words and return their numbers; ``joined`` words may be encoded side by side."""
        b_ids = self.b.encode(words, num_threads=1)
        raw = [b" " + word.encode() for word in words]
        equal = [b"".join(map(self.b_tokens.__getitem__, ids)) == text for ids, text in zip(b_ids, raw)]
        texts = [" " + word for word, same in zip(words, equal) if same]
        if not texts:
            return [self.UNEQUAL] * len(words)
        if joined:
            texts = ["".join(texts[i : i + JOINED_WORDS]) for i in range(0, len(texts), JOINED_WORDS)]
        a = np.concatenate([np.array(self.a.encode_ordinary(text), np.int64) for text in texts])
        b = np.fromiter(chain.from_iterable(ids for ids, same in zip(b_ids, equal) if same), np.int64)
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        word_end = np.cumsum([len(text) for text, same in zip(raw, equal) if same])
        merged = np.sort(np.concatenate([a_end, b_end]), kind="stable")
        again = np.append(False, merged[1:] == merged[:-1])
        both, either = merged[again], merged[~again]
        links = np.stack([a[np.searchsorted(a_end, either)], b[np.searchsorted(b_end, either)]], 1).astype("<u4").tobytes()

        # Written groups: the ids of A, then those of B, in the order of groups.
        side = np.concatenate([np.searchsorted(both, a_end) * 2, np.searchsorted(both, b_end) * 2 + 1])
        order = np.argsort(side, kind="stable")
        side, last = side[order], np.append(np.diff(side[order]) != 0, True)
        ends = np.where(last, 1 + side % 2, 0)
        written = list(map(self.written.__getitem__, (np.concatenate([a, b])[order] + ends * self.ids).tolist()))

        upto = [np.searchsorted(x, word_end, "right") for x in (a_end, b_end, both, either)]
        first = len(self.links)
        self.sizes.append(np.diff(np.stack(upto[:3], 1), axis=0, prepend=0))
        tokens, link = [0, *(upto[0] + upto[1]).tolist()], [0, *(8 * upto[3]).tolist()]
        self.groups += ["".join(written[i:j]) for i, j in zip(tokens, tokens[1:])]
        self.links += [links[i:j] for i, j in zip(link, link[1:])]
        numbers = iter(range(first, len(self.links)))
        return [next(numbers) if same else self.UNEQUAL for same in equal]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        """The numbers of each text's words; ``UNEQUAL`` among them if its tokens don't give back its bytes."""
        if len(self.links) > CACHED_WORDS:
            self.clear()
        parts = [text.split(" ") for text in texts]
        new = list(set().union(*parts) - self.number.keys())
        # Next to other white space, a space is no boundary.
        safe = [word for word in new if word and not word[0].isspace() and not word[-1].isspace()]
        self.number.update(dict.fromkeys(new, self.UNSAFE))
        self.number.update(zip(safe, self._align(safe, True)))
        found = [list(map(self.number.__getitem__, words)) for words in parts]
        for i, numbers in enumerate(found):
            if self.UNSAFE in numbers:
                words = [part[1:] for part in SAFE.split(" " + texts[i])]
                new = [word for word in dict.fromkeys(words) if self.number.get(word, self.UNSAFE) < 0 and word not in self.apart]
                self.apart.update(zip(new, self._align(new, False)))
                found[i] = [self.apart[word] if self.number.get(word, self.UNSAFE) < 0 else self.number[word] for word in words]
        if len(self.sizes) > 1:
            self.sizes = [np.concatenate(self.sizes)]
        return found


@lru_cache(2)
def word_aligner(a_path: str, b_path: str) -> WordAligner:
    return WordAligner(a_path, b_path)


def _align(a_path: str, b_path: str) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, compress = word_aligner(a_path, b_path), zstandard.ZstdCompressor(1).compress
        for batch in batches:
            for row, _, offsets in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                found = aligner([text or "" for text in batch.column(1).slice(row, n).to_pylist()])
                found = [[] if aligner.UNEQUAL in numbers else numbers for numbers in found]
                sizes = aligner.sizes[0][list(chain.from_iterable(found))]
                ends = np.cumsum([0, *map(len, found)])
                sums = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(sizes, axis=0)])[ends]
                n_a, n_b, n_groups = np.diff(sums, axis=0).T
                links = [b"".join(map(aligner.links.__getitem__, numbers)) for numbers in found]
                groups = ["".join(map(aligner.groups.__getitem__, numbers))[:-1] for numbers in found]
                columns = [batch.column(0).slice(row, n), *map(pa.array, (n_a, n_b, n_groups)), pa.array([len(x) // 8 for x in links], pa.int64())]
                links = pa.array([compress(x) for x in links], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(groups, pa.string()), links], names=["doc", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
        # The stages that follow need the memory more.
        aligner.clear()

    return run


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers over a space followed by each whole text, one row per input row.

    ``a_path`` is the .json file of a byte-level tokenizer, ``b_path`` a
    sentencepiece model that puts the space itself; every executor can open
    them.  Special tokens are neither added nor recognised.

    Returns the id, the numbers of tokens ``n_a`` and ``n_b``, of ``n_groups``
    and of ``n_links``, and two lists in the order of the text.  ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``.  ``links`` has 8 bytes a link, the ids of A and B as
    little-endian unsigned 32-bit numbers, compressed with zstd.

    Null and empty texts have no tokens, nor have texts that the tokens don't
    give back byte by byte, such as those holding U+2581.  Rows may repeat and
    ids may be null; other columns are not read.
    """
    inner = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    kind = inner.schema["doc"].dataType.simpleString()
    schema = f"doc {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
    return inner.mapInArrow(_align(a_path, b_path), schema).withColumnRenamed("doc", id_column)


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def unpack(data: bytes, kind: str = "<u8") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few megabytes of links, unless a text is longer."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield batch.slice(at, 500)


def links_of(column: pa.Array) -> list[bytes]:
    """The bytes of each row's links."""
    return [zstandard.decompress(x) if x else b"" for x in column.to_pylist()]


def added_up(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in ascending order, each with the sum of its counts."""
    pair, count = np.concatenate(pairs), np.concatenate(counts)
    order = np.argsort(pair, kind="stable")
    pair = pair[order]
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(pair) else np.empty(0, np.int64)
    return pair[first], np.add.reduceat(count[order], first) if len(first) else count


def _count_runs(parts: int) -> Callable:
    """Sorted runs of pairs and their counts, filed by B id in pieces that don't cut an id in two."""

    def pieces(run: int, pairs: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        target = (mix(pairs >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        target, pairs, counts = target[order], pairs[order], counts[order]
        new_id = np.flatnonzero(np.append(True, pairs[1:] >> np.uint64(32) != pairs[:-1] >> np.uint64(32)))
        filled = np.stack([target[new_id], (new_id - np.searchsorted(target, target[new_id])) // PIECE_PAIRS])
        starts = new_id[np.append(True, np.any(filled[:, 1:] != filled[:, :-1], axis=0))]
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(pairs)]):
            yield int(target[start]), run, int(pairs[start] >> np.uint64(32)), pack(pairs[start:end]), pack(counts[start:end])

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spill = 0

        def spilled(run: int, pairs: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
            if len(pairs):
                part, of, first, keys, sums = zip(*pieces(run, pairs, counts))
                columns = [pa.array(part, pa.int32()), pa.array(of, pa.int32()), pa.array([spill] * len(part), pa.int32()), pa.array(first, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(keys, pa.binary()), pa.array(sums, pa.binary())], names=["part", "run", "spill", "first", "pairs", "counts"])

        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in slices(batches):
            runs = batch.column(0).to_numpy(zero_copy_only=False)
            for run in np.unique(runs).tolist():
                data = b"".join(links_of(batch.column(1).filter(pa.array(runs == run))))
                pair, count = np.unique(np.frombuffer(data, "<u8"), return_counts=True)
                before = held.pop(run, (pair[:0], count[:0]))
                held[run] = added_up([before[0], pair], [before[1], count])
            if sum(len(pair) for pair, _ in held.values()) > HELD_PAIRS:
                for run, sums in held.items():
                    yield from spilled(run, *sums)
                held, spill = {}, spill + 1
        for run, sums in held.items():
            yield from spilled(run, *sums)

    return task


class Run:
    """One sorted run of a merge: opens its pieces one at a time and collects what is known of their pairs."""

    def __init__(self, of: int, pieces: list[tuple[int, bytes, bytes]]):
        self.of, self.pieces = of, sorted(pieces, key=lambda piece: piece[0], reverse=True)
        self._open()

    def _open(self) -> None:
        _, self.packed, counts = self.pieces.pop()
        self.pair, self.count = unpack(self.packed), unpack(counts, "<i8")
        ids = (self.pair >> np.uint64(32)).astype(np.int64)
        self.start = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])).tolist()
        self.ids = ids[self.start].tolist()
        self.start.append(len(ids))
        self.at, self.known = 0, np.empty(len(ids), np.int64)

    def slice(self) -> slice:
        return slice(self.start[self.at], self.start[self.at + 1])

    def step(self) -> tuple[int, bytes, bytes] | None:
        """Go on to the next B id; returns the piece with its answers if it is done."""
        self.at += 1
        if self.at < len(self.ids):
            return None
        done = self.of, self.packed, pack(self.known)
        if self.pieces:
            self._open()
        else:
            self.ids = []
        return done


def merge_runs(runs: list[Run]) -> Iterator[tuple[int, bytes, bytes]]:
    """Merge by B id; yields each piece of a run with twice its pairs' total counts, plus one for an id's highest."""
    heap = [(run.ids[0], i) for i, run in enumerate(runs)]
    heapq.heapify(heap)
    while heap:
        b, same = heap[0][0], []
        while heap and heap[0][0] == b:
            same.append(runs[heapq.heappop(heap)[1]])
        found = [run.slice() for run in same]
        pair, total = added_up([run.pair[at] for run, at in zip(same, found)], [run.count[at] for run, at in zip(same, found)])
        known = 2 * total + (total == total.max())
        for run, at in zip(same, found):
            run.known[at] = known[np.searchsorted(pair, run.pair[at])]
            if done := run.step():
                yield done
            if run.ids:
                heapq.heappush(heap, (run.ids[run.at], run.number))


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces: dict[tuple[int, int, int], list] = {}
    for batch in batches:
        for part, run, spill, first, pairs, counts in zip(*(column.to_pylist() for column in batch.columns)):
            pieces.setdefault((part, run, spill), []).append((first, pairs, counts))
    runs = [Run(run, found) for (_, run, _), found in pieces.items()]
    for i, run in enumerate(runs):
        run.number = i
    for run, pairs, known in merge_runs(runs):
        yield pa.RecordBatch.from_arrays([pa.array([run], pa.int32()), pa.array([pairs], pa.binary()), pa.array([known], pa.binary())], names=["run", "pairs", "known"])


def _contribute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what is known of each text's links; the answers of a run come before its texts."""
    of, answers, pair, known = None, [], np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in slices(batches):
        runs, answer = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        border = np.flatnonzero(np.append(True, (runs[1:] != runs[:-1]) | (answer[1:] != answer[:-1])))
        for start, end in zip(border.tolist(), [*border[1:].tolist(), len(runs)]):
            if runs[start] != of:
                of, answers, pair, known = runs[start], [], pair[:0], known[:0]
            part = batch.slice(start, end - start)
            if answer[start]:
                answers += zip(part.column(2).to_pylist(), part.column(3).to_pylist())
                continue
            if answers:
                pair = np.concatenate([unpack(x) for x, _ in answers])
                order = np.argsort(pair)
                pair, known = pair[order], np.concatenate([unpack(x, "<i8") for _, x in answers])[order]
                answers = []
            links = links_of(part.column(2))
            value = known[np.searchsorted(pair, np.frombuffer(b"".join(links), "<u8"))]
            ends = np.cumsum([0, *(len(x) // 8 for x in links)])
            best, total = (np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) for x in (value & 1, value >> 1))
            yield pa.RecordBatch.from_arrays([part.column(4), pa.array(best), pa.array(total)], names=["row", "n_best", "count_sum"])


def count_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by what all rows together say of them.

    The count of a pair of ids is the number of links of all rows that hold it.
    ``count_sum`` adds up the counts of a row's links; ``n_best`` is how many of
    them have the highest count of their B id, ties included.  All other columns
    stay.  Null and empty ``links`` give zeros; an empty table gives no rows.
    """
    spark = aligned.sparkSession
    rest = [name for name in aligned.columns if name != "links"]
    stored = f"{new_run_dir(spark, 'links')}/aligned"
    row = F.struct(*(F.col(f"`{name}`") for name in rest)).alias("row")
    aligned.select(F.spark_partition_id().alias("run"), "links", row).write.parquet(stored)
    rows = spark.read.schema(f"run int, links binary, row {aligned.select(row).schema['row'].dataType.simpleString()}").parquet(stored)
    parts = partitions(aligned)
    runs = rows.select("run", "links").mapInArrow(_count_runs(parts), "part int, run int, spill int, first long, pairs binary, counts binary")
    known = runs.repartitionById(parts, "part").mapInArrow(_merge, "run int, pairs binary, known binary")
    kind = rows.schema["row"].dataType.simpleString()
    both = known.select("run", F.lit(True).alias("answer"), "pairs", "known", F.lit(None).cast(kind).alias("row")).unionByName(
        rows.select("run", F.lit(False).alias("answer"), F.col("links").alias("pairs"), F.lit(None).cast("binary").alias("known"), "row")
    )
    both = both.repartitionById(parts, F.col("run") % parts).sortWithinPartitions("run", F.desc("answer"))
    return both.mapInArrow(_contribute, f"row {kind}, n_best long, count_sum long").select("row.*", "n_best", "count_sum")
