"""Finding token windows that occur more than once in a corpus, without sending the corpus around.

Every window of n tokens is filed under the smallest hash of the short grams
it holds.  That hash depends on the window's content alone, so all copies of a
window meet in one partition; and neighbouring windows mostly share it, so a
document is filed as a few dozen runs a page instead of one entry a window.

1. Each task hashes its documents into runs and drops those that repeat an
   earlier run of the same batch, which keeps hot passages small.
2. Runs meet by key.  A run whose tokens all equal those of an earlier run is
   repeated as a whole.  Only runs that share a key but differ, such as those
   at the edges of a repeated passage, need a look at their tokens.
3. Those tokens are cut from the documents and meet by key again, where a
   ``resolve`` function finds the equal windows exactly.
   A key with very many differing runs, as at the edges of a passage that
   stands in many contexts, has its windows filed one by one under their own
   hashes, so that they spread over all partitions.  Of equal ones in a block
   of documents only the earliest travels.
4. The repeated windows return to their documents.

Windows are equal when 64-bit hashes of their tokens, and of all tokens of the
run, are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .exchange import batches_of, fold, partitions, ranges, unfold
from .text import prefix_hash, range_hash, text_blocks, token_codes, window_runs

RUN_COLUMNS = {"doc": "long", "start": "int", "count": "int", "key": "long", "mark": "long", "copy": "int"}
RUNS = "part int, " + ", ".join(f"{name} array<{kind}>" for name, kind in RUN_COLUMNS.items())
CUT_COLUMNS = {"doc": "long", "start": "int", "count": "int", "known": "int"}
CUTS = "part int, " + ", ".join(f"{name} array<{kind}>" for name, kind in CUT_COLUMNS.items()) + ", tokens binary"
#: Stands for a missing id: both joins then read the documents in the same way, and share one shuffle of their text.
NO_ID = -(1 << 63)
SPANS = "doc long, start int, count int, key long, spread boolean"
#: With more differing runs than this, the windows of a key are spread over all partitions.
MANY_RUNS = 10_000


def split_copies(runs: dict[str, np.ndarray], within: bool) -> dict[str, np.ndarray]:
    """Sort runs and mark those that repeat an earlier one as a whole in ``copy``.

    Earlier means a smaller document id; with ``within`` also an earlier start
    in the same document.  A run listed twice counts once.
    """
    order = np.lexsort((runs["start"], runs["doc"], runs["mark"], runs["key"]))
    runs = {name: values[order] for name, values in runs.items()}
    if not len(order):
        return runs
    same = np.zeros(len(order), bool)
    same[1:] = (runs["key"][1:] == runs["key"][:-1]) & (runs["mark"][1:] == runs["mark"][:-1])
    leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    again = same.copy()
    again[1:] &= (runs["doc"][1:] == runs["doc"][:-1]) & (runs["start"][1:] == runs["start"][:-1])
    later = same if within else runs["doc"] > runs["doc"][leader]
    runs["copy"] = np.where(later & ~again, 1, runs["copy"]).astype(np.int32)
    return {name: values[~again] for name, values in runs.items()}


def _file_runs(grams: Callable, window: int, gram: int, parts: int, within: bool) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = []
            for row, data, offsets in text_blocks(batch.column(1)):
                runs = window_runs(*grams(data, offsets), window, gram)
                found.append(runs | {"row": runs["row"] + row})
            runs = {name: np.concatenate([x[name] for x in found]) for name in ("row", "start", "count", "key", "mark")} if found else {}
            if not found or not len(runs["row"]):
                continue
            runs["doc"] = ids[runs.pop("row")]
            runs = split_copies(runs | {"copy": np.zeros(len(runs["doc"]), np.int32)}, within)
            part = np.where(runs["copy"] == 1, runs["doc"] % parts, (runs["key"] % np.uint64(parts)).astype(np.int64))
            yield fold(part, {name: (kind, runs[name]) for name, kind in RUN_COLUMNS.items()})

    return run


def _meet(within: bool, many: int) -> Callable:
    """Of the runs with one key: those repeated as a whole (null key), and those whose tokens must be compared."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = unfold(batches, list(RUN_COLUMNS))
        if not len(runs["doc"]):
            return
        known = runs["copy"] == 1
        rest = split_copies({name: values[~known] for name, values in runs.items()}, within)
        copy = rest["copy"] == 1
        own = {name: values[~copy] for name, values in rest.items()}
        n = len(own["doc"])
        new_key = np.ones(n, bool)
        new_key[1:] = own["key"][1:] != own["key"][:-1]
        first = np.flatnonzero(new_key)
        size = np.diff(np.append(first, n))
        head = np.repeat(first, size)
        unlike = np.logical_or.reduceat(own["mark"] != own["mark"][head], first) if n else np.empty(0, bool)
        if not within and n:
            unlike &= np.logical_or.reduceat(own["doc"] != own["doc"][head], first)
        ask = np.repeat(unlike, size)
        columns = {name: np.concatenate([runs[name][known], rest[name][copy], own[name][ask]]) for name in ("doc", "start", "count", "key")}
        plain = np.arange(len(columns["doc"])) < known.sum() + copy.sum()
        spread = np.concatenate([np.zeros(int(plain.sum()), bool), np.repeat(size > many, size)[ask]])
        batch = pa.RecordBatch.from_arrays(
            [pa.array(columns["doc"], pa.int64()), pa.array(columns["start"], pa.int32()), pa.array(columns["count"], pa.int32()), pa.array(columns["key"].astype(np.int64), pa.int64(), mask=plain), pa.array(spread)],
            names=["doc", "start", "count", "key", "spread"],
        )
        for at in range(0, len(batch), 50_000):
            yield batch.slice(at, 50_000)

    return run


def _single_windows(cut: dict[str, np.ndarray], begin: np.ndarray, values: np.ndarray, window: int, within: bool) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Cut runs into windows; those that repeat an earlier one of the block are ``known`` and joined to runs again.

    Returns the runs, where their tokens begin, and a hash of each run's first window.
    """
    run = np.repeat(np.arange(len(begin)), cut["count"])
    shift = ranges(np.zeros(len(begin), np.int64), cut["count"].astype(np.int64))
    doc, start, at = cut["doc"][run], cut["start"][run] + shift, begin[run] + shift
    mark = range_hash(prefix_hash(token_codes(values)), at, at + window)
    order = np.lexsort((start, doc, mark))
    new = np.ones(len(order), bool)
    new[1:] = mark[order[1:]] != mark[order[:-1]]
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    known = np.zeros(len(order), bool)
    known[order] = (doc[order] > doc[head]) | (within & (start[order] > start[head]) & (doc[order] == doc[head]))
    edge = ~known
    edge[:1] = True
    edge[1:] |= ~known[:-1] | (run[1:] != run[:-1])
    first = np.flatnonzero(edge)
    count = np.diff(np.append(first, len(order)))
    return {"doc": doc[first], "start": start[first], "count": count, "known": known[first].astype(np.int32)}, at[first], mark[first]


def _cut(tokens: Callable, window: int, parts: int, within: bool) -> Callable:
    """Send the tokens of the runs in question to the partition of their key, or of each window if the key has too many."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            asks = batch.column(2)
            lists = pc.list_value_length(asks).to_numpy(zero_copy_only=False).astype(np.int64)
            start, count, key, spread = (x.to_numpy(zero_copy_only=False) for x in asks.flatten().flatten())
            ends = np.cumsum(lists)
            for row, data, offsets in text_blocks(batch.column(1)):
                values, at = tokens(data, offsets)
                rows = np.arange(row, row + len(offsets) - 1)
                pick = slice(int(ends[row] - lists[row]), int(ends[rows[-1]]))
                local = np.repeat(rows - row, lists[rows])
                length = count[pick].astype(np.int64) + window - 1
                fits = start[pick] + length <= at[local + 1] - at[local]
                if not fits.any():
                    continue
                local = local[fits]
                cut = {"doc": ids[row + local], "start": start[pick][fits], "count": count[pick][fits], "known": np.zeros(len(local), np.int32)}
                begin, mark, apart = at[local] + cut["start"], key[pick][fits].view(np.uint64), spread[pick][fits]
                if apart.any():
                    singles = _single_windows({name: x[apart] for name, x in cut.items()}, begin[apart], values, window, within)
                    cut = {name: np.concatenate([x[~apart], singles[0][name]]) for name, x in cut.items()}
                    begin, mark = np.concatenate([begin[~apart], singles[1]]), np.concatenate([mark[~apart], singles[2]])
                length = np.where(cut["known"] == 1, 0, cut["count"].astype(np.int64) + window - 1)
                part = np.where(cut["known"] == 1, cut["doc"] % parts, (mark % np.uint64(parts)).astype(np.int64))
                yield fold(part, {name: (kind, cut[name]) for name, kind in CUT_COLUMNS.items()}, (length, values[ranges(begin, length)]))

    return run


def _settle(resolve: Callable, window: int, dtype: type) -> Callable:
    """Find the repeated windows among the tokens that met; neighbouring ones become one span."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = unfold(batches, [*CUT_COLUMNS, "tokens"])
        if not len(cuts["doc"]):
            return
        values = cuts.pop("tokens").view(dtype)
        known = cuts["known"] == 1
        if known.any():
            yield from batches_of({name: pa.array(cuts[name][known]) for name in ("doc", "start", "count")})
            cuts = {name: x[~known] for name, x in cuts.items()}
            if not len(cuts["doc"]):
                return
        length = cuts["count"].astype(np.int64) + window - 1
        begin = np.cumsum(length) - length
        segment = np.repeat(np.arange(len(length)), cuts["count"])
        at = ranges(begin, cuts["count"].astype(np.int64))
        start = cuts["start"][segment] + at - begin[segment]
        repeated = resolve(values, begin, at, cuts["doc"][segment], start)
        edge = np.ones(len(at), bool)
        edge[1:] = (repeated[1:] != repeated[:-1]) | (segment[1:] != segment[:-1])
        first = np.flatnonzero(edge)
        size = np.diff(np.append(first, len(at)))
        keep = repeated[first]
        first, size = first[keep], size[keep]
        columns = [pa.array(cuts["doc"][segment[first]], pa.int64()), pa.array(start[first], pa.int32()), pa.array(size, pa.int32())]
        batch = pa.RecordBatch.from_arrays(columns, names=["doc", "start", "count"])
        for i in range(0, len(batch), 50_000):
            yield batch.slice(i, 50_000)

    return run


def with_repeated_windows(docs: DataFrame, window: int, gram: int, grams: Callable, tokens: Callable, dtype: type, resolve: Callable, within: bool) -> DataFrame:
    """``docs`` (doc, text, others) with ``spans``, the repeated windows of each document as (first window, number).

    ``grams`` and ``tokens`` turn a block of text into gram hashes and tokens,
    each with the offsets of the documents.  ``resolve(tokens, segment starts,
    window starts, doc, start)`` tells which windows also occur earlier.
    ``within`` lets an earlier place in the same document count.  Rows without
    an id are compared with nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    parts = partitions(docs)
    docs = docs.select(F.coalesce("doc", F.lit(NO_ID)).alias("doc"), "text", "others")
    runs = docs.where(F.col("doc") != NO_ID).select("doc", "text").mapInArrow(_file_runs(grams, window, gram, parts, within), RUNS)
    met = runs.repartitionById(parts, F.col("part")).mapInArrow(_meet(within, MANY_RUNS), SPANS).checkpoint()
    asks = met.where("key IS NOT NULL").groupBy("doc").agg(F.collect_list(F.struct("start", "count", "key", "spread")).alias("asks"))
    cuts = docs.join(asks, "doc").select("doc", "text", "asks", "others").mapInArrow(_cut(tokens, window, parts, within), CUTS)
    settled = cuts.repartitionById(parts, F.col("part")).mapInArrow(_settle(resolve, window, dtype), "doc long, start int, count int")
    spans = met.where("key IS NULL").select("doc", "start", "count").unionByName(settled)
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    return docs.join(spans, "doc", "left").select(F.nullif("doc", F.lit(NO_ID)).alias("doc"), "text", "spans", "others")


def covered(offsets: np.ndarray, spans: pa.Array, window: int) -> np.ndarray:
    """Which tokens of a block lie in one of its documents' repeated windows; ``offsets`` in tokens."""
    lists = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    start, count = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in spans.flatten().flatten())
    row = np.repeat(np.arange(len(lists)), lists)
    total = int(offsets[-1])
    begin = np.minimum(offsets[row] + start, offsets[row + 1])
    end = np.minimum(begin + count + window - 1, offsets[row + 1])
    change = np.bincount(begin, minlength=total + 1) - np.bincount(end, minlength=total + 1)
    return np.cumsum(change[:total]) > 0
