"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

Vectors are normalised, so a cosine is a distance.  A hash projects a vector on
random Gaussian directions and cuts each projection into steps of equal width;
near vectors mostly fall into the same steps.  Several tables of such hashes
bring near-certain contact.  Within a bucket all cosines are computed at once,
and a pair counts in the first table that brings it together, so links are
counted without being listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .components import connected_components, union_find
from .exchange import partitions
from .text import mix
from .vectors import usable_vectors, vectors_of

BUCKET_ROWS = 2_000


def bucket_codes(units: np.ndarray, tables: int, projections: int, width: float) -> np.ndarray:
    """Bucket of each unit vector in each table, as a 64-bit code."""
    random = np.random.default_rng(23)
    directions = random.normal(size=(units.shape[1], tables * projections))
    steps = np.floor((units @ directions + random.uniform(0, width, tables * projections)) / width).astype(np.int64).view(np.uint64)
    codes = np.repeat(np.arange(tables, dtype=np.uint64)[None], len(units), 0)
    for i in range(projections):
        codes = mix(codes * np.uint64(0x9E3779B97F4A7C15) + steps[:, i::projections])
    return codes.view(np.int64)


def _units(column: pa.Array) -> np.ndarray:
    rows = vectors_of(column)
    rows = rows / np.abs(rows).max(1, keepdims=True, initial=1e-300)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _file(tables: int, projections: int, width: float) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                codes = bucket_codes(_units(part.column(1)), tables, projections, width)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * tables), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=["id", "vector", "copies", "group", "codes"])

    return run


def _compare(cosine: float) -> Callable:
    """Links within each cell of a partition; cells come in order, and a cell is one bucket or two blocks of one."""

    def links(cell: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(cell).combine_chunks().to_batches()[0]
        table = rows.column(1)[0].as_py()
        side = rows.column(3).to_numpy()
        ids, copies = rows.column(4).to_numpy(), rows.column(6).to_numpy()
        units, codes = _units(rows.column(5)), vectors_of(rows.column(7))
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        near = units[left] @ units[right].T >= cosine
        near &= ids[left][:, None] != ids[right][None]
        a, b = np.nonzero(near)
        a, b = left[a], right[b]
        first = ~(codes[a, :table] == codes[b, :table]).any(1)
        a, b = a[first], b[first]
        count = np.bincount(a, copies[b], len(ids)).astype(np.int64)
        if side.max() == 1:
            count += np.bincount(b, copies[a], len(ids)).astype(np.int64)
        node, root = union_find(ids[a], ids[b])
        linked = np.flatnonzero(count)
        columns = [np.concatenate([ids[linked], node]), np.concatenate([count[linked], np.zeros(len(node), np.int64)]), np.concatenate([ids[linked], root])]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["id", "links", "root"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in (0, 2)])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if cell and (cell[0].column(0)[0].as_py(), cell[0].column(2)[0].as_py()) != (keys[0, start], keys[1, start]):
                    yield links(cell)
                    cell = []
                cell.append(batch.slice(start, end - start))
        if cell:
            yield links(cell)

    return run


def near_duplicate_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", group_column: str = "label", cosine: float = 0.98, tables: int = 32, projections: int = 8, width: float = 1.2
) -> DataFrame:
    """Link vectors of the same group whose cosine in double precision is ``cosine`` or more.

    Returns the id, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable) and ``kept``, true for that smallest one.  With
    the defaults a pair at a cosine of 0.98 is missed with a chance of 1 in
    200,000, and nearer ones less often.

    Equal vectors of a group are compared once and count with their number.
    Rows without a group, and those whose vector is null, empty or zero or holds
    a null or non-finite component, are linked with nothing.  Ids must be
    unique; rows without one are returned alone.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    usable = usable_vectors(rows, id_column, vector_column, F.col(group_column).alias("group")).where("`group` IS NOT NULL")
    classes = usable.groupBy("group", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    schema = "id long, vector array<double>, copies long, `group` long, codes array<long>"
    named = classes.select(F.col("first").alias("id"), "vector", "copies", F.xxhash64("group").alias("group"))
    filed = named.mapInArrow(_file(tables, projections, width), schema).checkpoint()
    entries = filed.select("id", F.posexplode("codes").alias("tab", "code"), "group").select("id", F.xxhash64("group", "code").alias("bucket"), "tab")
    shared = entries.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET_ROWS).alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = entries.join(shared, "bucket").withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    cells = placed.select("id", "bucket", "tab", (low * F.col("blocks") + high).alias("cell"), side.alias("side")).join(filed, "id")
    cells = cells.select("bucket", "tab", "cell", "side", "id", "vector", "copies", "codes").repartition(partitions(rows), "bucket", "cell").sortWithinPartitions("bucket", "cell")
    links = cells.mapInArrow(_compare(cosine), "id long, links long, root long").checkpoint()
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.where("id != root").select("id", "root").distinct())
    found = classes.join(counts, classes["first"] == counts["id"], "left").drop("id").join(groups, F.col("first") == F.col("node"), "left")
    found = found.select("group", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    linked = usable.join(found, ["group", "vector"]).select("id", "n_links", "component_id")
    out = rows.select(F.col(id_column).cast("long").alias("own")).join(linked, F.col("own") == F.col("id"), "left")
    component = F.coalesce("component_id", "own")
    return out.select(F.col("own").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("own") == component, F.lit(True)).alias("kept"))
