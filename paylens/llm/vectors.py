"""Vector columns: which rows can be compared, and their values as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str, *keep: str) -> DataFrame:
    """``id``, ``vector`` in double precision, and ``keep``, for rows with an id and a finite vector other than zero."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    found = rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), *keep)
    return found.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def vectors_of(column: pa.Array) -> np.ndarray:
    """A list column without nulls as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)
