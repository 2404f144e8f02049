"""Token counts and ids of whole texts by a tokenizer file, without encoding the same word twice.

A byte-level tokenizer never joins text across a single space that stands
between two other characters: the space always opens a new token.  Texts,
however long, are therefore split there.  Tasks take documents in batches of
equal bytes, encode the parts that they have not met lately in one call, and
add up what is known of them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import text_blocks

CACHED_PARTS = 400_000
JOINED_PARTS = 256
SAFE = re.compile(r"(?<=\S)(?= \S)")


class PartCache:
    """What ``encode`` returns for each part of a text between safe boundaries.

    ``encode`` takes a list of strings; ``encode_parts`` takes strings that start
    with a space and may stand next to each other.  Parts are looked up without
    that space; a text's first part, which has none, is kept apart.
    """

    def __init__(self, encode: Callable[[list[str]], list], encode_parts: Callable[[list[str]], list]):
        self.encode, self.encode_parts = encode, encode_parts
        self.inner: dict[str, object] = {}
        self.first: dict[str, object] = {}

    def __call__(self, texts: list[str]) -> Iterator[list]:
        """For each text, what is known of its parts in order."""
        if len(self.inner) > CACHED_PARTS:
            self.inner.clear()
        if len(self.first) > CACHED_PARTS:
            self.first.clear()
        parts = [text.split(" ") for text in texts]
        new = list(set().union(*parts) - self.inner.keys())
        # Next to other white space, a space is no boundary: such parts are never looked up alone.
        safe = [x for x in new if x and not x[0].isspace() and not x[-1].isspace()]
        self.inner.update(dict.fromkeys(new))
        self.inner.update(zip(safe, self.encode_parts([" " + x for x in safe])))
        whole = [self._first(text, split) for text, split in zip(texts, parts)]
        heads = list({x for x, _ in whole} - self.first.keys())
        self.first.update(zip(heads, self.encode(heads)))
        for head, rest in whole:
            yield [self.first[head], *rest]

    def _first(self, text: str, parts: list[str]) -> tuple[str, list]:
        head = parts[0]
        rest = list(map(self.inner.__getitem__, parts[1:]))
        if None not in rest and not head[-1:].isspace() and (head or len(parts) == 1):
            return head, rest
        parts = SAFE.split(text)
        new = [x for x in dict.fromkeys(parts[1:]) if self.inner.get(x[1:]) is None]
        known = dict(zip(new, self.encode(new)))
        return parts[0], [known[x] if x in known else self.inner[x[1:]] for x in parts[1:]]


@lru_cache(4)
def part_cache(path: str, kind: str) -> PartCache:
    """A cache of token counts (``count``) or of ids as little-endian 32-bit bytes (``ids``)."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab().items():
        sizes[number] = len(token)
    for number, token in tokenizer.get_added_tokens_decoder().items():
        sizes[number] = len(token.content.encode())

    def together(texts: list[str]) -> tuple[np.ndarray, list[int]]:
        """Ids of all texts, encoded in long strings, and where each text's ids end: tokens cover all bytes in order."""
        if not texts:
            return np.empty(0, "<u4"), []
        joined = ["".join(texts[i : i + JOINED_PARTS]) for i in range(0, len(texts), JOINED_PARTS)]
        ids = np.concatenate([np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
        ends = np.cumsum(np.fromiter((len(x.encode()) for x in texts), np.int64, len(texts)))
        return ids, np.searchsorted(np.cumsum(sizes[ids]), ends, "right").tolist()

    def count_parts(texts: list[str]) -> list[int]:
        return np.diff(together(texts)[1], prepend=0).tolist()

    def id_parts(texts: list[str]) -> list[bytes]:
        ids, ends = together(texts)
        raw = ids.tobytes()
        return [raw[4 * a : 4 * b] for a, b in zip([0, *ends], ends)]

    if kind == "count":
        return PartCache(lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], count_parts)
    return PartCache(lambda texts: [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], id_parts)


def _count(path: str) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = part_cache(path, "count")
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                texts = [x or "" for x in batch.column(1).slice(row, n).to_pylist()]
                tokens = [sum(known) for known in cache(texts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), pa.array(np.diff(offsets)), pa.array(tokens, pa.int64())], names=["doc", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``n_bytes`` and ``n_tokens`` of each whole text, one row per input row.

    ``tokenizer_path`` is the .json file of a byte-level tokenizer that every
    executor can open.  No begin or end tokens are added and nothing is cut;
    strings of special tokens count as the tokenizer takes them by default.  A
    null text counts as an empty one, with no bytes and no tokens.  Rows may
    repeat and ids may be null; other columns are not read.
    """
    inner = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    kind = inner.schema["doc"].dataType.simpleString()
    return inner.mapInArrow(_count(tokenizer_path), f"doc {kind}, n_bytes long, n_tokens long").withColumnRenamed("doc", id_column)
