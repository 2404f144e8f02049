"""Connected components of linked values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest value that links lead to, for all linked values but the smallest ones.

    ``links`` has two columns of one orderable type; rows may repeat or link a
    value with itself.  Alternates large and small stars: each value passes its
    smallest neighbour first to its larger neighbours, then to its smaller
    ones, until every component is a star around its smallest value.  That
    takes a number of rounds that grows with the logarithm of the longest
    chain.  A value with very many links is aggregated before the shuffle and
    its join is one that adaptive execution can split.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges, before = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct().checkpoint(), None
    while True:
        near = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = near.groupBy("node").agg(F.least(F.first("node"), F.min("low")).alias("root"))
        large = near.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("root").alias("low")).distinct().checkpoint()
        lowest = large.groupBy("node").agg(F.min("low").alias("root"))
        others = large.join(lowest, "node").where("low != root").select(F.col("low").alias("node"), F.col("root").alias("low"))
        edges = others.unionByName(lowest.select("node", F.col("root").alias("low"))).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("low").alias("component"))
        before = now
