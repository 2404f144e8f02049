"""Allowing or blocking web addresses by rules, and the rest by what rules say of similar paths.

Rules decide what they cover.  Their verdicts label those pages, and a tree of
path templates carries them over to the others.  Each host is a root.  Segments
that vary, such as numbers and long codes, become wildcards.  Going down the
tree, a segment keeps a branch of its own only if its labels differ clearly
from those of its siblings; all others merge into one wildcard branch.  A
template is rejected if too few of its labelled pages are allowed, where few
labels count less than those of the template above.

Everything runs on Spark's own functions, over distinct paths with counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for a host and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """A struct of ``rule`` (host and path) and ``verdict``: the longest rule that fits, else null.

    Of rules of equal length the one with the longer host counts, then a block.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host), r.verdict == "block")):
        name = rule.host.translate(str.maketrans(CAPITALS, SMALL))
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(name + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def path_shape(path: Column) -> Column:
    """The path with numbers, and segments of 16 characters or more that hold a digit, as wildcards."""
    coded = F.regexp_replace(path, r"(?<=/)(?=[^/0-9]*+[0-9])[^/]{16,}+", "*")
    return F.regexp_replace(coded, "[0-9]++", "*")


def _descend(paths: DataFrame, level: int, smoothing: float, deviations: float) -> DataFrame:
    """Give every path the branch that it takes below its present one, and that branch's purity."""
    paths = paths.withColumn("segment", F.get("segments", F.lit(level)))
    sums = [F.sum("labelled").alias("labelled"), F.sum("allowed").alias("allowed")]
    children = paths.where("segment IS NOT NULL").groupBy("host", "branch", "segment").agg(*sums)
    node = children.groupBy("host", "branch").agg(F.sum("labelled").alias("of"), F.sum("allowed").alias("of_allowed"))
    share = F.col("of_allowed") / F.nullif(F.col("of"), F.lit(0))
    apart = F.abs(F.col("allowed") - F.col("labelled") * share) > deviations * F.sqrt(F.col("labelled") * share * (1 - share))
    name = F.when(F.coalesce(apart, F.lit(False)), F.col("segment")).otherwise(F.lit("*"))
    children = children.join(node, ["host", "branch"]).select("host", "branch", "segment", "labelled", "allowed", F.concat("branch", F.lit("/"), name).alias("next"))
    merged = children.groupBy("host", "next").agg(F.sum("labelled").alias("n"), F.sum("allowed").alias("n_allowed"))
    step = children.select("host", "branch", "segment", "next").join(merged, ["host", "next"])
    purity = (F.col("n_allowed") + smoothing * F.col("purity")) / (F.col("n") + smoothing)
    return paths.join(step, ["host", "branch", "segment"], "left").select(
        "host",
        "shape",
        "segments",
        "labelled",
        "allowed",
        F.coalesce("next", "branch").alias("branch"),
        F.coalesce(purity, F.col("purity")).alias("purity"),
    )


def path_templates(paths: DataFrame, levels: int = 4, smoothing: float = 5.0, deviations: float = 1.96) -> DataFrame:
    """The template of each distinct path and the smoothed share of its labelled pages that are allowed.

    ``paths`` has ``host``, ``shape``, ``labelled`` and ``allowed``, one row per
    host and shape.  Returns these with ``template`` and ``purity``.  A path of
    more than ``levels`` segments has all further ones together as its last.
    """
    ensure_checkpoint_dir(paths.sparkSession)
    overall = paths.agg(F.coalesce(F.sum("allowed") / F.nullif(F.sum("labelled"), F.lit(0)), F.lit(1.0))).scalar()
    hosts = paths.groupBy("host").agg(F.sum("labelled").alias("n"), F.sum("allowed").alias("n_allowed")).withColumn("overall", overall)
    root = (F.col("n_allowed") + smoothing * F.col("overall")) / (F.col("n") + smoothing)
    tree = paths.join(hosts, "host").select(
        "host",
        "shape",
        F.split(F.ltrim(F.col("shape"), F.lit("/")), "/", levels).alias("segments"),
        "labelled",
        "allowed",
        F.lit("").alias("branch"),
        root.alias("purity"),
    )
    for level in range(levels):
        tree = _descend(tree.checkpoint(), level, smoothing, deviations)
    return tree.select("host", "shape", "labelled", "allowed", F.col("branch").alias("template"), "purity")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_column: str = "page_id", url_column: str = "url", least_purity: float = 0.3) -> DataFrame:
    """Whether each address is to be allowed or blocked, one row per input row.

    Returns the id, ``host``, ``path``, ``rule`` (null where none fits),
    ``verdict``, ``template`` and ``purity``.  The longest fitting rule decides;
    without one, the page is blocked if its path template has a ``purity``,
    the smoothed share of allowed pages, below ``least_purity``.  Without any
    labelled page all are allowed.

    A null address, or one without ``://``, has an empty host and path.  Rows
    may repeat, and count as often; ids may be null.  Other columns are not
    read.  ``rules`` become part of the query, which suits hundreds of them.
    """
    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    judged = pages.select(F.col(id_column).alias("page"), host.alias("host"), path.alias("path"))
    judged = judged.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("by"), path_shape(F.col("path")).alias("shape"))
    paths = judged.groupBy("host", "shape").agg(
        F.count("by.verdict").alias("labelled"), F.count_if(F.col("by.verdict") == "allow").alias("allowed")
    )
    learned = path_templates(paths).select("host", "shape", "template", "purity")
    verdict = F.coalesce("by.verdict", F.when(F.col("purity") < least_purity, "block").otherwise("allow"))
    return judged.join(learned, ["host", "shape"], "left").select(
        F.col("page").alias(id_column), "host", "path", "by.rule", verdict.alias("verdict"), "template", "purity"
    )
