"""The smallest sets of columns that tell all records of a table apart."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import ensure_checkpoint_dir

# Estimates are within some 2 %; sets that fall further short than this can't be keys.
CLEARLY_FEWER = 0.9
# Counterexamples are looked for among about so many rows first.
FIRST_ROWS = 500_000


def minimal_keys(df: DataFrame) -> tuple[int, int, list[tuple[str, ...]]]:
    """Rows, distinct records, and each column set that identifies the records while no smaller set within it does.

    NULL equals NULL.  Two different records that agree in a set of columns rule
    out this set and all within it, wherever they are found.  Most sets fall by
    such pairs among a small part of the rows, from the largest set down.  What
    is left is judged on all rows, smallest first: by an estimate of the distinct
    values, then exactly.  A set that holds a key already found is never looked
    at.  The number of sets may double with each column, so this suits tables of
    up to a dozen or so.
    """
    ensure_checkpoint_dir(df.sparkSession)
    columns, rows, n = df.columns, df.count(), df.distinct().count()
    if not n:
        return 0, 0, []
    some = df.sample(min(1.0, FIRST_ROWS / rows), seed=0).distinct().checkpoint()
    found = some.count()
    possible = {len(columns): [tuple(columns)]}
    for size in range(len(columns) - 1, 0, -1):
        around = [set(names) for names in possible[size + 1]]
        sets = [names for names in combinations(columns, size) if sum(set(names) < larger for larger in around) == len(columns) - size]
        distinct = some.agg(*(F.count_distinct(F.struct(*names)) for names in sets)).first() if sets else ()
        possible[size] = [names for names, values in zip(sets, distinct) if values == found]
    keys: list[tuple[str, ...]] = []
    for size in range(1, len(columns)):
        sets = [names for names in possible[size] if not any(set(key) <= set(names) for key in keys)]
        # A digest passes over NULLs, so it also takes where they stand.
        digests = [F.xxhash64(*names, *(F.isnull(name) for name in names)) for names in sets]
        about = df.agg(*(F.hll_sketch_estimate(F.hll_sketch_agg(digest)) for digest in digests)).first() if sets else ()
        keys += [names for names, values in zip(sets, about) if values >= CLEARLY_FEWER * n and df.select(*names).distinct().count() == n]
    return rows, n, keys or [tuple(columns)]
