"""Fill-in-the-middle training texts: cut each text in three and move its middle to the end.

Cuts are given in characters, texts as UTF-8 bytes.  A rolling hash cuts the
bytes into chunks wherever their content says so, so passages that texts share
fall into equal chunks.  A cache, keyed by the chunks' whole content, keeps a
summary of each: its number of characters, and whether a mark such as ``<P>``
lies in it or could begin or end at its borders.  Adding up the summaries tells
which chunk holds a cut; only that chunk is then looked at again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .exchange import ranges
from .text import text_blocks

ROLLING = 16
LEAST, MOST = 64, 2048
EDGE_BITS = np.uint64(0xFF << 40)
CACHED_CHUNKS = 50_000
_CODES = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64)


class Marks(NamedTuple):
    """What stands before the prefix, the suffix and the middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def chunk_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Borders of content-defined chunks of ``LEAST`` to ``MOST`` bytes; a document's last one may be shorter.

    ``offsets`` are the documents' borders, which are always borders of chunks.
    """
    h, width = _CODES[data], 1
    while width < ROLLING:
        h[width:] = h[width:] + (h[:-width] << np.uint64(width))
        width *= 2
    found = np.flatnonzero((h & EDGE_BITS) == 0) + 1
    # An edge close behind another edge, or behind a document's start, is none.
    found = found[np.diff(found, prepend=-LEAST) >= LEAST]
    found = found[found - offsets[np.searchsorted(offsets, found, "right") - 1] >= LEAST]
    edges = np.union1d(offsets, found)
    length = np.diff(edges)
    pieces = -(-length // MOST)
    nth = ranges(np.zeros(len(length), np.int64), pieces)
    return np.append(np.repeat(edges[:-1], pieces) + nth * np.repeat(length, pieces) // np.repeat(pieces, pieces), edges[-1])


class ChunkSummaries:
    """Characters, marks and border flags of chunks, computed once per content."""

    def __init__(self, marks: tuple[str, ...]):
        self.marks = [mark.encode() for mark in marks]
        if max(map(len, self.marks)) > LEAST // 2:
            raise ValueError("marks are too long")
        # A mark cut in two: one flag for each place of the cut.
        self.halves = [(mark[:i], mark[i:]) for mark in self.marks for i in range(1, len(mark))]
        self.known: dict[bytes, tuple[int, bool, int, int]] = {}

    def _summary(self, chunk: bytes) -> tuple[int, bool, int, int]:
        characters = int(np.count_nonzero((np.frombuffer(chunk, np.uint8) & 0xC0) != 0x80))
        ends = sum(1 << i for i, (left, _) in enumerate(self.halves) if chunk.endswith(left))
        begins = sum(1 << i for i, (_, right) in enumerate(self.halves) if chunk.startswith(right))
        return characters, any(mark in chunk for mark in self.marks), begins, ends

    def __call__(self, chunks: list[bytes]) -> list[tuple[int, bool, int, int]]:
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        for chunk in set(chunks) - self.known.keys():
            self.known[chunk] = self._summary(chunk)
        return [self.known[chunk] for chunk in chunks]


def _character_at(chunk: bytes, nth: int) -> int:
    """Where the ``nth`` character of the chunk starts, counted from 0; its end if there are only ``nth``."""
    starts = np.flatnonzero((np.frombuffer(chunk, np.uint8) & 0xC0) != 0x80)
    return int(starts[nth]) if nth < len(starts) else len(chunk)


def _transform(marks: Marks, changed: int, suffix_first: int) -> Callable:
    p, s, m = (mark.encode() for mark in marks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = ChunkSummaries(marks)
        for batch in batches:
            draws = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(2, 6)], 1).tolist()
            for row, data, offsets in text_blocks(batch.column(1)):
                raw, edges = data.tobytes(), chunk_edges(data, offsets)
                chunks = [raw[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                known = np.array(summaries(chunks), np.int64).reshape(-1, 4)
                before = np.concatenate([[0], np.cumsum(known[:, 0])])
                first = np.searchsorted(edges, offsets)
                seam = np.zeros(len(chunks) + 1, bool)
                seam[1:-1] = (known[:-1, 3] & known[1:, 2]) != 0
                seam[first] = False
                marked = np.concatenate([[0], np.cumsum(known[:, 1].astype(bool) | seam[:-1])])
                marked = (marked[first[1:]] > marked[first[:-1]]).tolist()
                total = before[first]
                rows = []
                for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    n = int(total[i + 1] - total[i])
                    one, two, change, order = draws[row + i]
                    if not n or marked[i] or change % 100 >= changed:
                        rows.append((n, "plain", None, None, raw[start:end]))
                        continue
                    cuts = sorted((one % (n + 1), two % (n + 1)))
                    at = []
                    for cut in cuts:
                        k = min(int(np.searchsorted(before, total[i] + cut, "right")) - 1, int(first[i + 1]) - 1)
                        at.append(int(edges[k]) + _character_at(chunks[k], int(total[i] + cut - before[k])))
                    prefix, middle, suffix = raw[start : at[0]], raw[at[0] : at[1]], raw[at[1] : end]
                    form = "spm" if order % 100 < suffix_first else "psm"
                    parts = (s, suffix, p, prefix, m, middle) if form == "spm" else (p, prefix, s, suffix, m, middle)
                    rows.append((n, form, cuts[0], cuts[1] - cuts[0], b"".join(parts)))
                n, form, before_middle, middle, output = zip(*rows)
                ends = np.concatenate([[0], np.cumsum([len(x) for x in output])]).astype(np.int32)
                text = pa.Array.from_buffers(pa.string(), len(rows), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(b"".join(output))])
                columns = [batch.column(0).slice(row, len(rows)), pa.array(n, pa.int64()), pa.array(form), pa.array(before_middle, pa.int64()), pa.array(middle, pa.int64()), text]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 1,
    changed: int = 90,
    suffix_first: int = 20,
    marks: Marks = Marks(),
) -> DataFrame:
    """Each whole text with its middle moved to the end, one row per input row.

    Returns the id, ``n`` (characters), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null where nothing moved) and ``output``.  ``form`` is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) for
    ``suffix_first`` percent of the changed texts, or ``plain``: the text as it
    was.  ``changed`` percent of the texts are changed, but never one that is
    empty or holds a mark.

    Both cuts and the form follow from the SHA-256 digest of seed and id, so a
    run can be repeated; rows with equal ids, or null ones, draw alike.  A null
    text counts as an empty one.  Other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    inner = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"), *draws)
    columns = f"doc {inner.schema['doc'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string"
    return inner.mapInArrow(_transform(marks, changed, suffix_first), columns).withColumnRenamed("doc", id_column)


def restored_text(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    part = F.split(output, "|".join(re.escape(mark) for mark in marks))
    psm, spm = F.concat(part[1], part[3], part[2]), F.concat(part[2], part[3], part[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
