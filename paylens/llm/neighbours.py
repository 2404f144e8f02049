"""Nearest neighbours by largest inner product, with a forest of random-projection trees.

Every tree halves the space again and again by planes between two random rows.
A search walks all trees through one priority queue, which holds the branches
not yet taken by how far the query lies on their wrong side, and takes leaves
until they hold a given share of the table.  Their rows are scored exactly.

A row longer than others can have a large inner product from afar.  Rows
therefore get one more coordinate that makes them all equally long; queries get
a zero there, and the nearest row is then the one with the largest product.

Equal vectors are indexed and scored once, with the smallest ids that have them.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .exchange import partitions, ranges
from .vectors import usable_vectors, vectors_of

SAMPLE_ROWS = 20_000
CELL_ROWS = 5_000


def grow_tree(sample: np.ndarray, depth: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Planes (normal, threshold) of a complete tree in heap order, each halving the sample rows that reach it."""
    normals = np.zeros((1 << depth, sample.shape[1]))
    levels = np.zeros(1 << depth)
    node = np.ones(len(sample), np.int64)
    for place in range(1, 1 << depth):
        here = np.flatnonzero(node == place)
        pair = random.choice(here, 2, replace=False) if len(here) > 1 else None
        normal = sample[pair[0]] - sample[pair[1]] if pair is not None else np.zeros(sample.shape[1])
        length = np.linalg.norm(normal)
        normals[place] = normal / length if length else random.normal(size=sample.shape[1]) / sample.shape[1] ** 0.5
        side = sample[here] @ normals[place]
        levels[place] = np.median(side) if len(here) else 0.0
        node[here] = 2 * place + (side > levels[place])
    return normals, levels


def leaves_of(rows: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The leaf of each row, counted from 0."""
    normals, levels = tree
    node = np.ones(len(rows), np.int64)
    while len(node) and node[0] < len(levels):
        node = 2 * node + (np.einsum("ij,ij->i", rows, normals[node]) > levels[node])
    return node - len(levels)


def search_leaves(query: np.ndarray, trees: list[tuple[np.ndarray, np.ndarray]], rows: np.ndarray, share: float, least: int) -> list[int]:
    """The most promising leaves over all trees, as tree * leaves + leaf.

    ``rows`` has the rows of each leaf.  Leaves are taken until they hold
    ``share`` times the table's rows, and those of one tree at least ``least``:
    leaves of different trees share rows, those of one tree don't.
    """
    size = len(trees[0][1])
    margins = [normals @ query - levels for normals, levels in trees]
    queue = [(0.0, tree, 1) for tree in range(len(trees))]
    wanted, least = share * rows[:size].sum(), min(least, int(rows[:size].sum()))
    found: list[int] = []
    held = [0] * len(trees)
    while queue and (sum(held) < wanted or max(held) < least):
        far, tree, node = heapq.heappop(queue)
        while node < size:
            margin = margins[tree][node]
            heapq.heappush(queue, (far + margin * margin, tree, 2 * node + (margin <= 0)))
            node = 2 * node + (margin > 0)
        leaf = tree * size + node - size
        if rows[leaf]:
            found.append(leaf)
            held[tree] += int(rows[leaf])
    return found


def _leaves(trees: list, longest: float, rows: np.ndarray) -> np.ndarray:
    """The leaf of each row in each tree, one tree after the other, as tree * leaves + leaf."""
    rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", rows, rows), 0))
    wide = np.column_stack([rows, rest])
    return np.concatenate([leaves_of(wide, tree) + i * len(tree[1]) for i, tree in enumerate(trees)])


def _count_leaves(trees: list, longest: float) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(trees) * len(trees[0][1]), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                np.add.at(n, _leaves(trees, longest, vectors_of(batch.column(1).slice(at, 1000))), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], names=["leaf", "n"])

    return run


def _place_rows(trees: list, longest: float, blocks: int, parts: int) -> Callable:
    """A copy of each row for its leaf in every tree, filed by the task that holds the leaf's block."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                row = np.tile(np.arange(len(part)), len(trees))
                cell = _leaves(trees, longest, vectors_of(part.column(1))) * blocks + first_ids(part.column(0))[row] % blocks
                yield _filed(part, cell % parts, row, cell, np.ones(len(row), np.int64), False)

    return run


def _place_queries(trees: list, rows: np.ndarray, share: float, least: int, blocks: int, parts: int) -> Callable:
    """A copy of each query for every task that holds some of its leaves, with the list of their blocks."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                found = [search_leaves(x, trees, rows, share, least) for x in np.pad(vectors_of(part.column(1)), ((0, 0), (0, 1)))]
                row = np.repeat(np.arange(len(part)), [len(x) * blocks for x in found])
                cell = (np.concatenate(found).astype(np.int64)[:, None] * blocks + np.arange(blocks)).ravel()
                order = np.lexsort((cell % parts, row))
                row, cell = row[order], cell[order]
                task = row * parts + cell % parts
                first = np.flatnonzero(np.append(True, task[1:] != task[:-1]))
                yield _filed(part, (cell % parts)[first], row[first], cell, np.diff(first, append=len(cell)), True)

    return run


def _filed(part: pa.RecordBatch, task: np.ndarray, row: np.ndarray, cells: np.ndarray, lengths: np.ndarray, queries: bool) -> pa.RecordBatch:
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    columns = [pa.array(task.astype(np.int32)), pa.array([queries] * len(row)), pa.ListArray.from_arrays(pa.array(ends), pa.array(cells))]
    return pa.RecordBatch.from_arrays([*columns, *(x.take(pa.array(row)) for x in part.columns)], names=["part", "is_query", "cells", "ids", "vector"])


def first_ids(column: pa.Array) -> np.ndarray:
    """The first id of each list; none is empty."""
    sizes = column.value_lengths().to_numpy()
    return column.flatten().to_numpy()[np.cumsum(sizes) - sizes]


def nearest_in(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, copies: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k ids with the largest inner product for each query, without the query itself; ties to smaller ids.

    ``rows`` are distinct; each has as many of the ``ids`` as ``copies`` says.
    """
    rough = queries @ rows.T
    # One of the rows may have no other id than the query's.
    bound = np.partition(rough, -k - 1, 1)[:, -k - 1] if k + 1 < len(rows) else np.full(len(queries), -np.inf)
    # Products of a matrix and of single rows differ in the last digits.
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(bound), bound, 0)))
    query, row = np.nonzero(rough >= (bound - slack)[:, None])
    score = np.einsum("ij,ij->i", queries[query], rows[row])
    found = ids[ranges((np.cumsum(copies) - copies)[row], copies[row])]
    query, score = np.repeat(query_ids[query], copies[row]), np.repeat(score, copies[row])
    other = query != found
    return _first_k(query[other], found[other], score[other], k)


def _first_k(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])
    query, ids, score = query[new], ids[new], score[new]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], score[rank < k]


def _score_cells(k: int) -> Callable:
    """Score queries against the rows of their cells; a partition has its rows before its queries."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        held, cells = [], None
        for batch in batches:
            split = int(np.count_nonzero(~batch.column(1).to_numpy(zero_copy_only=False)))
            if split:
                held.append(batch.slice(0, split))
            if held and split < batch.num_rows:
                cells, held = _by_cell(pa.Table.from_batches(held)), []
            for at in range(split, batch.num_rows if cells else split, 2000):
                part = batch.slice(at, 2000)
                vectors, ids = vectors_of(part.column(4)), first_ids(part.column(3))
                lists = part.column(2)
                cell, query = lists.flatten().to_numpy(), np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                order = np.argsort(cell, kind="stable")
                found, first = np.unique(cell[order], return_index=True)
                for name, asking in zip(found.tolist(), np.split(query[order], first[1:])):
                    if name in cells:
                        best = [np.concatenate(x) for x in zip(best, nearest_in(vectors[asking], ids[asking], *cells[name], k))]
                        if len(best[0]) > 500_000:
                            best = list(_first_k(*best, k))
        best = _first_k(*best, k)
        for at in range(0, len(best[0]), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[at : at + 50_000]) for x in best], names=["query_id", "id", "score"])

    return run


def _by_cell(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The vectors of each cell, their ids, and how many ids each has."""
    lists, vectors = rows.column("ids").combine_chunks(), vectors_of(rows.column("vector").combine_chunks())
    ids, copies = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
    start = np.cumsum(copies) - copies
    cell = rows.column("cells").combine_chunks().flatten().to_numpy()
    order = np.argsort(cell, kind="stable")
    names, first = np.unique(cell[order], return_index=True)
    return {name: (vectors[at], ids[ranges(start[at], copies[at])], copies[at]) for name, at in zip(names.tolist(), np.split(order, first[1:]))}


def distinct_vectors(table: DataFrame, most: int) -> DataFrame:
    """Each vector once, with the ``most`` smallest ids that have it, in order.

    Ids beyond these are dropped before the shuffle, so a vector with very many
    copies doesn't gather in one task.
    """
    order = Window.partitionBy("vector").orderBy("id")
    first = table.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= most)
    return first.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")).select("ids", "vector")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding", trees: int = 4, depth: int = 7, share: float = 1.25
) -> DataFrame:
    """For each query its ``k`` rows with the largest inner product: query_id, rank from 1, the id, score.

    Leaves are taken until they hold ``share`` times the table's rows, counted
    once a tree, and enough rows for ``k`` neighbours, or all there are; 1.25 over four trees looks at about three quarters of the rows and
    finds over 0.9 of the true neighbours even in data without any clusters.  Data
    with clusters needs far less.  Planes are fitted to at most 20,000 rows;
    every row is indexed.

    A row is no neighbour of the query with its id; ties go to smaller ids.
    Rows and queries whose vector is null, empty or zero, or holds a null or
    non-finite component, take no part, nor do those without an id.  Repeated
    ids count once.  All vectors must have the same length.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    # One id more than asked for, as the query's own doesn't count.
    table = distinct_vectors(usable_vectors(vectors, id_column, vector_column), k + 1).checkpoint()
    asked = usable_vectors(queries, id_column, vector_column).select(F.array("id").alias("ids"), "vector")
    longest, n = table.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))), F.count("*")).first()
    result = f"query_id long, {id_column} long, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    sample = np.array([r["vector"] for r in table.orderBy(F.xxhash64(F.col("ids")[0])).limit(SAMPLE_ROWS).collect()])
    sample = np.column_stack([sample, np.sqrt(np.maximum(longest**2 - (sample**2).sum(1), 0))])
    random = np.random.default_rng(7)
    forest = [grow_tree(sample, depth, random) for _ in range(trees)]
    rows = np.zeros(trees << depth, np.int64)
    for leaf, found in table.mapInArrow(_count_leaves(forest, longest), "leaf long, n long").groupBy("leaf").agg(F.sum("n")).collect():
        rows[leaf] = found
    blocks = -(-n // (CELL_ROWS << depth))
    parts = partitions(vectors)
    schema = "part int, is_query boolean, cells array<long>, ids array<long>, vector array<double>"
    cells = table.mapInArrow(_place_rows(forest, longest, blocks, parts), schema)
    cells = cells.unionByName(asked.mapInArrow(_place_queries(forest, rows, share, k + 1, blocks, parts), schema))
    found = cells.repartitionById(parts, "part").sortWithinPartitions("is_query").mapInArrow(_score_cells(k), result.replace(id_column, "id"))
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
