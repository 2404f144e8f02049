"""Packing token streams into fixed-length training sequences: concatenate and cut.

The tokens of all documents form one long stream.  A first pass sums the tokens
of every partition; the sums before a partition tell where its part of the
stream begins.  A second pass then cuts each document at the global multiples
of the sequence length, so tasks agree on the cuts without exchanging tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .byte_level import whole_text_ids
from .exchange import ranges
from .text import text_blocks

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _tokenize(path: str, end_id: int) -> Callable:
    """Ids as unsigned 16-bit values where all fit, which halves what is stored; ``wide`` tells."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = whole_text_ids(path)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for row, _, offsets in text_blocks(batch.column(1)):
                part = batch.slice(row, len(offsets) - 1)
                texts = [encode(x or "") for x in part.column(1).to_pylist()]
                ids = np.concatenate([x for text in texts for x in (text, end)]).astype("<u4", copy=False)
                wide = bool(ids.max() >= 1 << 16)
                size = (np.fromiter(map(len, texts), np.int64, len(texts)) + 1) * (4 if wide else 2)
                stored = ids if wide else ids.astype("<u2")
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                stored = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(stored.tobytes())])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([wide] * len(part)), stored], names=["doc", "wide", "ids"])

    return run


def _cut(length: int, first: dict[int, int]) -> Callable:
    """Cut the stream; ``first`` has the tokens before each partition."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = first.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                values = [np.frombuffer(x, "<u4" if wide else "<u2") for wide, x in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                tokens = np.array([len(x) for x in values])
                ends = place + np.cumsum(tokens)
                begin = ends - tokens
                pieces = (ends - 1) // length - begin // length + 1
                row = np.repeat(np.arange(len(tokens)), pieces)
                sequence = ranges(begin // length, pieces)
                left, right = np.maximum(begin[row], sequence * length), np.minimum(ends[row], (sequence + 1) * length)
                ids = np.concatenate(values).astype("<u4")
                cuts = np.append(left, ends[-1]) - place
                data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer((cuts * 4).astype(np.int32).tobytes()), pa.py_buffer(ids.tobytes())])
                columns = [part.column(0).take(pa.array(row)), *(pa.array(x) for x in (left - begin[row], right - left, tokens[row], sequence, left - sequence * length)), data]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
                place = int(ends[-1])

    return run


def pack_sequences(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", length: int = 1024, end_id: int = 0) -> DataFrame:
    """Lay the tokens of all documents end to end and cut them into sequences of ``length`` tokens.

    Each document is its token ids followed by ``end_id``.  Returns a row per
    piece: the id, ``start`` (its document's tokens before it), ``length``,
    ``doc_tokens`` (the document's tokens in all), ``sequence_id``, ``offset``
    (its place in the sequence) and ``ids`` (little-endian unsigned 32-bit).
    Every token lies in exactly one piece; only the last sequence is short.

    ``tokenizer_path`` is the .json file of a byte-level tokenizer that every
    executor can open.  A null or empty text is its end token alone.  Rows may
    repeat and ids may be null: each row is packed once.  Other columns are not
    read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    inner = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    kind = inner.schema["doc"].dataType.simpleString()
    tokens = inner.mapInArrow(_tokenize(tokenizer_path, end_id), f"doc {kind}, wide boolean, ids binary").checkpoint()
    totals = tokens.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(F.octet_length("ids") / F.when(F.col("wide"), 4).otherwise(2)).cast("long").alias("n"))
    first, before = {}, 0
    for part, n in sorted(totals.collect()):
        first[part] = before
        before += n
    return tokens.mapInArrow(_cut(length, first), f"doc {kind}, {PIECES}").withColumnRenamed("doc", id_column)
