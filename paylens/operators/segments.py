"""Searching all mixes of a few attributes for groups in which men's and women's pay differ clearly."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import chain, combinations
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.exact import exact_sum
from paylens.operators.peers import lookup
from paylens.session import ensure_checkpoint_dir


def gap_segments(people: DataFrame, dims: Sequence[str], size: int = 5, percent: int = 10, errors: int = 4) -> DataFrame:
    """Segments with at least ``size`` men and women whose mean salaries differ clearly.

    ``people`` has the text columns ``dims``, a boolean ``man`` and a non-NULL
    ``salary``.  A segment fixes a value of any of ``dims``, also of none; the
    others are NULL.  Means must differ by ``percent`` of the higher one and by
    more than ``errors`` standard errors.  Returns ``dims``, the numbers and
    means of both, and ``women_less``.
    """
    parts = {"male": F.col("man"), "female": ~F.col("man")}
    pay, square = F.col("salary"), F.col("salary").cast("double") * F.col("salary")
    cells = people.groupBy(*dims).agg(
        *chain.from_iterable(
            (F.count_if(who).alias(f"{name}_n"), exact_sum(F.when(who, pay)).alias(f"{name}_pay"), F.sum(F.when(who, square)).alias(f"{name}_squares"))
            for name, who in parts.items()
        )
    )
    sums = [F.sum(f"{name}_{what}").alias(f"{name}_{what}") for name in parts for what in ("n", "pay", "squares")]
    found = cells.cube(*dims).agg(F.grouping_id().alias("free"), *sums)
    # A NULL stands for any value, so segments that fix an unknown value are left out.
    known = [F.col(d).isNotNull() | (F.col("free").bitwiseAND(1 << i) != 0) for i, d in enumerate(reversed(dims))]
    found = found.where(reduce(and_, known)).where((F.col("male_n") >= size) & (F.col("female_n") >= size))
    for name in parts:
        n, total = F.col(f"{name}_n"), F.col(f"{name}_pay").cast("double")
        # Rounding in the squares is far below the tenth of the mean by which means must differ.
        variance = F.greatest(F.col(f"{name}_squares") - total * total / n, F.lit(0.0)) / (n - 1)
        found = found.withColumns({f"{name}_avg": total / n, f"{name}_error": variance / n})
    # Both means times both numbers: whole numbers, so a difference of exactly the percentage counts.
    men, women = F.col("male_pay") * F.col("female_n"), F.col("female_pay") * F.col("male_n")
    wide = F.abs(men - women) * 100 >= F.greatest(men, women) * percent
    clear = F.abs(F.col("male_avg") - F.col("female_avg")) > errors * F.sqrt(F.col("male_error") + F.col("female_error"))
    return found.where(wide & clear).select(*dims, "male_n", "female_n", "male_avg", "female_avg", (men > women).alias("women_less"))


def broadest(segments: DataFrame, dims: Sequence[str], alike: str) -> DataFrame:
    """The segments of which no broader one, with fewer values fixed, is among ``segments`` with the same ``alike``.

    Each segment looks up all its broader forms, 2 ** len(dims) at most, so
    segments are never compared in pairs.
    """
    ensure_checkpoint_dir(segments.sparkSession)
    segments = segments.checkpoint()
    kept = [c for c in segments.columns if c not in dims]
    forms = []
    for freed in chain.from_iterable(combinations(dims, k) for k in range(1, len(dims) + 1)):
        values = [F.when(F.lit(d not in freed), F.col(d)).alias(d) for d in dims]
        forms.append(F.struct(*values, reduce(or_, [F.col(d).isNotNull() for d in freed]).alias("broader")))
    # The segment of all rows has no broader form, but needs a row to stay.
    asked = segments.select(F.struct(*segments.columns).alias("own"), F.inline(F.array(*forms)))
    found = lookup(asked, segments.select(*dims, F.col(alike).alias("other")), dims)
    covered = F.bool_or(F.col("broader") & F.coalesce(F.col("other") == F.col(f"own.{alike}"), F.lit(False)))
    return found.groupBy("own").agg(covered.alias("covered")).where("NOT covered").select(*(f"own.{c}" for c in [*dims, *kept]))
