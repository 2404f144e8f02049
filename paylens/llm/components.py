"""Connected components of links between rows, by union-find in tasks and merging between them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .exchange import partitions

TOGETHER = 8


def union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links and the smallest node that each is connected to."""
    nodes, ids = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ids[: len(a)], ids[len(a) :]
    root = np.arange(len(nodes))
    while True:
        x, y = root[left], root[right]
        open_ = x != y
        if not open_.any():
            return nodes, nodes[root]
        left, right, x, y = left[open_], right[open_], x[open_], y[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root = up


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a partition by one from each node to its root."""
    found = list(batches)
    if found:
        a, b = (np.concatenate([x.column(i).to_numpy(zero_copy_only=False) for x in found]) for i in (0, 1))
        node, root = union_find(a, b)
        other = node != root
        yield pa.RecordBatch.from_arrays([pa.array(node[other]), pa.array(root[other])], names=["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable, for every linked node but the smallest ones.

    ``links`` has two long columns.  Each round contracts the links of every
    partition, whatever lies in it, so a node with very many links is spread
    over all of them; a node that got several roots links those in the next.

    Links take a few bytes where documents take thousands, so each task handles
    those of ``TOGETHER`` shuffle partitions; a round then writes few files, and
    contracts more at once.
    """
    ensure_checkpoint_dir(links.sparkSession)
    tasks = max(partitions(links) // TOGETHER, 1)
    while True:
        stars = links.coalesce(tasks).mapInArrow(_contract, "node long, root long").checkpoint()
        heads = stars.groupBy("node").agg(F.min("root").alias("head"))
        above = heads.select(F.col("node").alias("head"), F.col("head").alias("top"))
        raised = heads.coalesce(tasks).join(above, "head", "left").select("node", F.coalesce("top", "head").alias("root"), F.col("top").isNotNull().alias("moved"))
        split = stars.join(heads, "node").where("root != head").select(F.col("root").alias("node"), F.col("head").alias("root"), F.lit(True).alias("moved"))
        merged = raised.unionByName(split).coalesce(tasks).checkpoint()
        if merged.where("moved").isEmpty():
            return merged.select("node", F.col("root").alias("component"))
        links = merged.select("node", "root").distinct()
