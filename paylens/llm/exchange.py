"""Moving numpy arrays between tasks: rows that each hold many values for one partition.

A shuffle of one row per value costs far more than the values themselves when
there are several per hundred bytes of text.  Tasks therefore send, for every
target partition, one row of equally long array columns, and the receiving
task joins them again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ARROW = {"long": pa.int64(), "int": pa.int32(), "float": pa.float32(), "double": pa.float64()}


def partitions(df: DataFrame) -> int:
    """How many partitions a shuffle of this session has."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fold(part: np.ndarray, columns: dict[str, tuple[str, np.ndarray]], tokens: tuple[np.ndarray, np.ndarray] | None = None) -> pa.RecordBatch:
    """One row per value of ``part``: ``part``, an array column for each of ``columns`` (type, values).

    ``tokens`` is (lengths, values): a run of values for each element, sent as
    one binary column in the order of the elements.
    """
    order = np.argsort(part, kind="stable")
    ids, first = np.unique(part[order], return_index=True)
    offsets = np.append(first, len(part)).astype(np.int32)
    arrays, names = [pa.array(ids.astype(np.int32))], ["part"]
    for name, (kind, values) in columns.items():
        values = values[order]
        values = values.view(np.int64) if values.dtype == np.uint64 else values
        arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, ARROW[kind])))
        names.append(name)
    if tokens is not None:
        lengths, values = tokens
        data = values[ranges(np.cumsum(lengths)[order] - lengths[order], lengths[order])]
        ends = np.concatenate([[0], np.cumsum(lengths[order])]) * values.dtype.itemsize
        buffers = [None, pa.py_buffer(ends[offsets].astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())]
        arrays.append(pa.Array.from_buffers(pa.binary(), len(ids), buffers))
        names.append("tokens")
    return pa.RecordBatch.from_arrays(arrays, names=names)


def unfold(batches: Iterable[pa.RecordBatch], names: list[str]) -> dict[str, np.ndarray]:
    """The values of all rows of a partition, by column, in the order in which they came."""
    found: dict[str, list[np.ndarray]] = {name: [] for name in names}
    for batch in batches:
        for name in names:
            column = batch.column(batch.schema.get_field_index(name))
            if pa.types.is_binary(column.type):
                found[name] += [np.frombuffer(x, np.uint8) for x in column.to_pylist()]
            else:
                found[name].append(column.flatten().to_numpy(zero_copy_only=False))
    return {name: np.concatenate(parts) if parts else np.empty(0, np.int64) for name, parts in found.items()}


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... for ``length[0]`` values, then the next range."""
    total = int(length.sum())
    shift = np.repeat(start - (np.cumsum(length) - length), length)
    return np.arange(total) + shift


def batches_of(columns: dict[str, pa.Array], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Record batches of at most ``rows`` rows."""
    batch = pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)
