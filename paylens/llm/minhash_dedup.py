"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and union-find.

A SuperMinHash signature has m places.  Every shingle visits all of them in an
order of its own and offers, at its j-th visit, j plus a random fraction; each
place keeps the smallest offer.  The ranks of one shingle are correlated, which
makes the estimate less noisy than independent hashes, and a document is done
as soon as all its places hold less than j: for most documents after one or two
visits instead of m.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .components import connected_components
from .exchange import fold, partitions, ranges, unfold
from .text import LOWER, mix, prefix_hash, range_hash, text_blocks, word_grams, word_hashes, words

SKETCH = "doc long, n_shingles long, print_a long, print_b long, bands array<long>"
MEMBERS = "band long, doc long"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of each distinct shingle of a block, sorted; A-Z count as a-z.

    A document with fewer than ``size`` words has its whole word sequence as
    one shingle, one without words has none.
    """
    data = LOWER[data]
    start, end, at = words(data, offsets)
    hashes = word_hashes(data, start, end)
    count = np.diff(at)
    grams = word_grams(hashes, size)
    full = np.maximum(count - size + 1, 0)
    short = np.flatnonzero((count > 0) & (full == 0))
    doc = np.concatenate([np.repeat(np.arange(len(count)), full), short])
    value = np.concatenate([grams[ranges(at[:-1], full)], range_hash(prefix_hash(hashes), at[short], at[short + 1])])
    order = np.argsort(value)
    kind = np.uint16 if len(count) < 1 << 16 else np.int64
    order = order[np.argsort(doc[order].astype(kind), kind="stable")]
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return doc[new], value[new]


def super_minhash(doc: np.ndarray, value: np.ndarray, docs: int, places: int) -> np.ndarray:
    """Signatures of the sets in (doc, value) as a docs x places array; a missing document's row is all ones."""
    signature = np.full(docs * places, np.iinfo(np.uint64).max, np.uint64)
    visits = None
    for j in range(places):
        random = mix(value + np.uint64((j + 1) * 0xD1342543DE82EF95 % (1 << 64)))
        pick = j + ((random & np.uint64(0xFFFFFFFF)) * np.uint64(places - j) >> np.uint64(32)).astype(np.int64)
        if j:
            rows = np.arange(len(doc))
            place = visits[rows, pick]
            visits[rows, pick] = visits[:, j]
        else:
            place = pick
        np.minimum.at(signature, doc * places + place, (np.uint64(j) << np.uint64(32)) | (random >> np.uint64(32)))
        highest = signature.reshape(docs, places).max(1)
        active = highest[doc] > (np.uint64(j + 1) << np.uint64(32))
        if not active.any():
            break
        doc, value = doc[active], value[active]
        if j:
            visits = visits[active]
        else:
            visits = np.tile(np.arange(places, dtype=np.uint16), (len(doc), 1))
            visits[np.arange(len(doc)), place[active]] = 0
    return signature.reshape(docs, places)


def _sketch(size: int, bands: int, rows: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                doc, value = shingle_sets(data, offsets, size)
                signature = super_minhash(doc, value, n, bands * rows)
                band = np.repeat(np.arange(bands, dtype=np.uint64)[None], n, 0)
                for i in range(rows):
                    band = mix(band * np.uint64(0x9E3779B97F4A7C15) + signature[:, i::rows])
                first = np.searchsorted(doc, np.arange(n + 1))
                count = np.diff(first)
                prints = []
                for salt in (1, 2):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value ^ np.uint64(salt)), dtype=np.uint64)])
                    prints.append(pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands), pa.array(band.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), pa.array(count), *prints, lists], names=["doc", "n_shingles", "print_a", "print_b", "bands"])

    return run


def _file_bands(parts: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            band = lists.flatten().to_numpy(zero_copy_only=False)
            doc = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False))
            yield fold((band.view(np.uint64) % np.uint64(parts)).astype(np.int64), {"band": ("long", band), "doc": ("long", doc)})

    return run


def _shared_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of the bands that hold two documents or more."""
    rows = unfold(batches, ["band", "doc"])
    order = np.lexsort((rows["doc"], rows["band"]))
    band, doc = rows["band"][order], rows["doc"][order]
    same = band[1:] == band[:-1]
    shared = np.zeros(len(band), bool)
    shared[1:] |= same
    shared[:-1] |= same
    yield pa.RecordBatch.from_arrays([pa.array(band[shared]), pa.array(doc[shared])], names=["band", "doc"])


def _verify(size: int, percent: int) -> Callable:
    """Keep the pairs whose full shingle sets are similar enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(2)):
                n = len(offsets) - 1
                sets = [shingle_sets(data, offsets, size)]
                for at, more, ends in text_blocks(batch.column(3).slice(row, n)):
                    doc, value = shingle_sets(more, ends, size)
                    sets.append((doc + at, value))
                doc, value = (np.concatenate(x) for x in zip(*sets))
                order = np.lexsort((value, doc))
                doc, value = doc[order], value[order]
                twice = doc[1:][(doc[1:] == doc[:-1]) & (value[1:] == value[:-1])]
                common = np.bincount(twice, minlength=n)
                union = np.bincount(doc, minlength=n) - common
                yield batch.slice(row, n).select([0, 1]).filter(pa.array((100 * common >= percent * union) & (union > 0)))

    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80, bands: int = 24, rows: int = 4) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Returns the id, ``n_shingles``, ``component_id`` (the smallest id reachable
    over such links) and ``kept``, true for that smallest document.  Links are
    confirmed on full sets.  ``bands`` bands of ``rows`` signature places find
    the pairs: one at 80 % is missed with a chance of 3 in a million.

    Documents with equal sets are linked without comparison and stand for each
    other afterwards.  Texts that are null or without words have no shingles
    and are linked with nothing, as are rows without an id.  Rows that repeat
    an id are one document with several texts.  Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    parts = partitions(docs)
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    sketches = docs.mapInArrow(_sketch(size, bands, rows), SKETCH).checkpoint()
    full = sketches.where("n_shingles > 0 AND doc IS NOT NULL")
    classes = full.groupBy("n_shingles", "print_a", "print_b").agg(F.min("doc").alias("first"))
    distinct = full.join(classes.select(F.col("first").alias("doc")), "doc").dropDuplicates(["doc"])
    members = distinct.select("doc", "bands").mapInArrow(_file_bands(parts), "part int, band array<long>, doc array<long>")
    members = members.repartitionById(parts, F.col("part")).mapInArrow(_shared_bands, MEMBERS).checkpoint()
    groups = _linked_groups(docs, members, size, percent)
    first = full.join(classes, ["n_shingles", "print_a", "print_b"]).select("doc", "first").distinct()
    placed = first.join(groups, first["first"] == groups["node"], "left").select("doc", F.coalesce("component", "first").alias("component_id"))
    placed = placed.groupBy("doc").agg(F.min("component_id").alias("component_id"))
    out = sketches.select("doc", "n_shingles").join(placed, "doc", "left").select("doc", "n_shingles", F.coalesce("component_id", "doc").alias("component_id"))
    return out.select(F.col("doc").alias(id_column), "n_shingles", "component_id", F.coalesce(F.col("doc") == F.col("component_id"), F.lit(True)).alias("kept"))


def _linked_groups(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Components of the similar documents among those that share bands, without trying all pairs of a band.

    First each document is compared with the smallest one of its bands.  That
    joins nearly all copies; a document which it leaves apart from its family,
    the documents connected by bands, is then compared with all of that family.
    """
    centers = members.groupBy("band").agg(F.min("doc").alias("center"))
    stars = members.join(centers, "band").where("doc != center").select(F.col("center").alias("a"), F.col("doc").alias("b")).distinct().checkpoint()
    texts = stars.join(docs.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
    texts = texts.join(docs.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
    links = texts.select("a", "b", "text_a", "text_b").mapInArrow(_verify(size, percent), "a long, b long").checkpoint()
    missed = _compare_strays(docs, connected_components(stars), connected_components(links), size, percent)
    return connected_components(links.unionByName(missed))


def _compare_strays(docs: DataFrame, families: DataFrame, groups: DataFrame, size: int, percent: int, block: int = 1000) -> DataFrame:
    """Links between each family's largest group and the rest of it, and within the rest.

    The rest is compared with the whole family in blocks of about ``block``
    documents, so no task holds more than two blocks however large the family.
    """
    heads = families.select(F.col("component").alias("node"), "component").distinct()
    families = families.unionByName(heads).withColumnRenamed("component", "family")
    placed = families.join(groups, "node", "left").select("family", F.col("node").alias("doc"), F.coalesce("component", "node").alias("label"))
    sizes = placed.groupBy("family", "label").count().groupBy("family").agg(F.sum("count").alias("n"), F.max(F.struct("count", "label")).alias("main"))
    sizes = sizes.where("n > 2 AND n > main.count").select("family", F.col("main.label").alias("main"), F.ceil(F.col("n") / block).alias("all"), F.ceil((F.col("n") - F.col("main.count")) / block).alias("rest"))
    placed = placed.join(sizes, "family").checkpoint()
    sets = docs.join(placed, "doc").select("doc", "text", "family", "label", "main", "all", "rest").mapInArrow(
        _sets(size), "doc long, family long, label long, main long, `all` long, rest long, shingles array<long>"
    )
    own = lambda blocks: F.pmod(F.xxhash64("doc"), F.col(blocks))
    columns = ["family", "doc", "label", "shingles"]
    whole = sets.select(*columns, F.lit(False).alias("stray"), own("all").alias("x"), F.explode(F.sequence(F.lit(0), F.col("rest") - 1)).alias("y"))
    stray = sets.where("label != main").select(*columns, F.lit(True).alias("stray"), F.explode(F.sequence(F.lit(0), F.col("all") - 1)).alias("x"), own("rest").alias("y"))
    cells = whole.unionByName(stray).repartition(partitions(docs), "family", "x", "y").sortWithinPartitions("family", "x", "y")
    return cells.select("family", "x", "y", "stray", "doc", "label", "shingles").mapInArrow(_compare_cells(percent), "a long, b long").checkpoint()


def _sets(size: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                doc, value = shingle_sets(data, offsets, size)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(n + 1)).astype(np.int32)), pa.array(value.view(np.int64)))
                part = batch.slice(row, n)
                yield pa.RecordBatch.from_arrays([part.column(0), *part.columns[2:], lists], names=["doc", *batch.schema.names[2:], "shingles"])

    return run


def _compare_cells(percent: int) -> Callable:
    """Similar pairs of a stray and another document of its cell; a partition's cells come one after the other."""

    def compare(cell: pa.Table) -> pa.RecordBatch:
        stray, doc, label = (cell.column(name).to_numpy() for name in ("stray", "doc", "label"))
        lists = cell.column("shingles").combine_chunks()
        count = lists.value_lengths().to_numpy()
        first = np.cumsum(count) - count
        kinds, ids = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        mark = np.zeros(len(kinds), np.int64)
        left, right = [], []
        for i in np.flatnonzero(stray):
            own = ids[first[i] : first[i] + count[i]]
            mark[own] = 1
            common = np.add.reduceat(mark[ids], first)
            mark[own] = 0
            found = np.flatnonzero((100 * common >= percent * (count + count[i] - common)) & (label != label[i]))
            left.append(np.minimum(doc[found], doc[i]))
            right.append(np.maximum(doc[found], doc[i]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (left, right)], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
            cut = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), batch.num_rows]
            if kept and any(kept[0].column(i)[0].as_py() != keys[i, 0] for i in range(3)):
                yield compare(pa.Table.from_batches(kept))
                kept = []
            for start, end in zip(cut, cut[1:]):
                if start:
                    yield compare(pa.Table.from_batches(kept))
                    kept = []
                kept.append(batch.slice(start, end - start))
        if kept:
            yield compare(pa.Table.from_batches(kept))

    return run
