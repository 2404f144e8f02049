"""Roles, pay curves, shifts and sketches against plain-Python versions, laws and small made-up cases."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from paylens.operators.components import connected_components
from paylens.operators.curves import cheapest_cuts, rising_fit
from paylens.operators.inequality import lorenz_curve
from paylens.operators.roles import title_roles
from paylens.operators.sketches import span_quantiles, store_month_sketches
from paylens.plans import curves
from tests.test_bruteforce import cleaned_rows
from tests.test_comparisons import delivered

FOLDERS = ["sf_small", "odd"]


def one_edit(a: str, b: str) -> bool:
    """Whether a character added, left out or replaced, or two neighbours swapped, turn ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) < len(b):
        return a[i:] == b[i + 1 :] and len(b) == len(a) + 1
    return i < len(a) and (a[i + 1 :] == b[i + 1 :] or (a[i : i + 2] == b[i : i + 2][::-1] and a[i + 2 :] == b[i + 2 :]))


def plain_roles(counts: Counter) -> dict[str, str]:
    """Compare all pairs of titles, then follow the links."""
    forms = {title: tuple(title.lower().split()) for title in counts}
    root = {form: form for form in forms.values()}

    def find(form):
        while root[form] != form:
            form = root[form]
        return form

    letters = lambda word: sum(c.isalpha() for c in word)
    for a, b in itertools.combinations(sorted(root), 2):
        other = [(x, y) for x, y in zip(a, b) if x != y]
        if len(a) == len(b) and len(other) == 1 and min(map(letters, other[0])) >= 5 and one_edit(*other[0]):
            root[max(find(a), find(b))] = min(find(a), find(b))
    groups = defaultdict(list)
    for title in counts:
        groups[find(forms[title])].append(title)
    best = {of: min(titles, key=lambda t: (-counts[t], t)) for of, titles in groups.items()}
    return {title: best[find(forms[title])] for title in counts}


def test_misspelt_titles_join_a_role(spark):
    # Made-up misspellings: all edits, chains of edits, short words, grades and repeated letters.
    words = ["Engineer", "Enginer", "Engineeer", "Engieneer", "Enginees", "Enginers", "Data", "Date", "viii,", "xiii,", "aaaaa", "aaaa", "aaaaaa", "Größe", "GRÖSSE", "größen"]
    rng = random.Random(5)
    titles = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 3))) + rng.choice(["", " ", " x"]) for _ in range(400)] + ["", " ", None]
    rows = title_roles(spark.createDataFrame([(t,) for t in titles], "job_title string")).collect()
    assert {r["job_title"]: r["role"] for r in rows} == plain_roles(Counter(t for t in titles if t is not None))


def test_components_of_chains_and_hubs(spark):
    rng = random.Random(1)
    chain = list(range(1000, 1150))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(0, i) for i in range(1, 300)] + [(i, i) for i in range(2000, 2005)] + [(5000, 5001)] * 3
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1000 for i in range(1001, 1150)} | {i: 0 for i in range(1, 300)} | {5001: 5000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_lorenz(pay: list[int]) -> list[tuple]:
    """Cut sorted salaries into tenths by exact fractions and compare all pairs."""
    pay, n, total = sorted(pay), len(pay), sum(pay)
    if not total:
        return [(k, None, None, None) for k in range(1, 11)]
    share = [
        sum(x * max(Fraction(0), min(Fraction(i + 1), Fraction(k * n, 10)) - max(Fraction(i), Fraction((k - 1) * n, 10))) for i, x in enumerate(pay)) / total
        for k in range(1, 11)
    ]
    gini = Fraction(sum(abs(x - y) for x in pay for y in pay), 2 * n * total)
    return [(k, float(share[k - 1]), float(sum(share[:k])), float(gini)) for k in range(1, 11)]


@pytest.mark.parametrize("pay", [[], [0, 0], [5], [1, 2, 3], [7] * 25, [3 * 10**18] * 4 + [1], [random.Random(2).randint(0, 90) for _ in range(333)]])
def test_lorenz_curve_of_small_tables(spark, pay):
    df = spark.createDataFrame([(x,) for x in [*pay, None, -4]], "salary long")
    found = sorted(map(tuple, lorenz_curve(df, "salary").collect()))
    for got, want in zip(found, plain_lorenz(pay), strict=True):
        assert got == pytest.approx(want, abs=1e-12)
    for same in (df.union(df), df.select((F.col("salary") * 2).alias("salary")) if max(pay, default=0) < 10**18 else df):
        assert [x for row in sorted(map(tuple, lorenz_curve(same, "salary").collect())) for x in row] == pytest.approx([x for row in found for x in row], abs=1e-12)


@pytest.mark.parametrize("which", FOLDERS)
def test_pay_scales_never_fall_and_fit_best(spark, request, which):
    """Checks each fit by the min-max formula for monotone regression, which needs no pooling."""
    folder = request.getfixturevalue(which)
    steps = defaultdict(lambda: defaultdict(list))
    for _, _, _, title, years, salary in cleaned_rows(folder):
        if salary is not None and years is not None and years >= 0:
            steps[title][years].append(salary)
    found = defaultdict(dict)
    for title, years, *rest in curves.monotone_experience_pay(spark, folder).collect():
        found[title][years] = rest
    assert found.keys() == steps.keys()
    for title, of in steps.items():
        years = sorted(of)
        assert sorted(found[title]) == years
        total, count = ([0, *itertools.accumulate(f(of[y]) for y in years)] for f in (sum, len))
        mean = lambda i, j: (total[j] - total[i]) / (count[j] - count[i])
        for k, year in enumerate(years):
            fit = max(min(mean(i, j) for j in range(k + 1, len(years) + 1)) for i in range(k + 1))
            assert found[title][year] == pytest.approx([len(of[year]), sum(of[year]) / len(of[year]), fit], rel=1e-12)


def test_equal_means_are_left_alone():
    assert rising_fit([10, 20, 3], [1, 2, 1]) == [(33, 4)] * 3
    assert rising_fit([10, 20, 30], [1, 2, 1]) == [(10, 1), (20, 2), (30, 1)]
    assert rising_fit([], []) == []


def plain_cuts(months: list[list[int]]) -> list[int]:
    """Try every cutting."""
    pay = [x for month in months for x in month]
    spread = lambda xs: sum(x * x for x in xs) - Fraction(sum(xs) ** 2, len(xs))
    per_cut = 3 * spread(pay) / len(pay) * Fraction(math.log(len(pay)))
    cuttings = [c for k in range(len(months)) for c in itertools.combinations(range(1, len(months)), k)]

    def cost(cuts):
        borders = [0, *cuts, len(months)]
        return sum(spread([x for month in months[i:j] for x in month]) for i, j in zip(borders, borders[1:])) + per_cut * len(cuts), len(cuts), cuts

    return list(min(cuttings, key=cost))


def test_cuts_are_the_cheapest_of_all():
    rng = random.Random(8)
    for case in range(120):
        shift = rng.choice([0, 5, 40])
        months = [[rng.randint(0, 9) + shift * (i >= 3) - shift * (i >= 6) for _ in range(rng.randint(1, 12))] for i in range(rng.randint(1, 8))]
        months = [[7] for _ in months] if case == 0 else [[0], [9], [0], [9]] if case == 1 else months
        sums = [len(m) for m in months], [sum(m) for m in months], [sum(x * x for x in m) for m in months]
        assert cheapest_cuts(*sums) == plain_cuts(months)
        assert cheapest_cuts(sums[0], [3 * x for x in sums[1]], [9 * x for x in sums[2]]) == plain_cuts(months)


@pytest.fixture(scope="module")
def months(request):
    def of(which):
        found = defaultdict(lambda: defaultdict(list))
        for month, _, title, _, salary in delivered(request.getfixturevalue(which)):
            found[title][month].append(salary)
        return found

    return of


@pytest.mark.parametrize("which", FOLDERS)
def test_change_points_of_delivered_records(spark, request, months, which):
    want = set()
    for title, by_month in months(which).items():
        present = sorted(by_month)
        pay = [by_month[m] for m in present]
        cuts = cheapest_cuts([len(x) for x in pay], [sum(x) for x in pay], [sum(y * y for y in x) for x in pay])
        want |= {(title, present[cut]) for cut in cuts}
    rows = curves.pay_change_points(spark, request.getfixturevalue(which)).collect()
    assert {(r["job_title"], r["change_month"]) for r in rows} == want and len(rows) == len(want)


def rank_error(values: list[int], q: float, found: int) -> int:
    """How far the nearest place of ``found`` in the sorted values is from the quantile's place."""
    places = [i for i, x in enumerate(sorted(values), 1) if x == found]
    return min(abs(place - math.ceil(q * len(values))) for place in places)


@pytest.mark.parametrize("which", FOLDERS)
def test_spans_are_answered_from_month_sketches(spark, request, months, which):
    by_month = defaultdict(list)
    for of in months(which).values():
        for month, pay in of.items():
            by_month[month] += pay
    rows = curves.monthly_pay_sketches(spark, request.getfixturevalue(which)).collect()
    assert {(r["first_month"], r["last_month"]) for r in rows} == {(a, b) for a in by_month for b in by_month if a <= b} and len(rows) == len(by_month) * (len(by_month) + 1) // 2
    for row in rows:
        values = [x for month, pay in by_month.items() if row["first_month"] <= month <= row["last_month"] for x in pay]
        assert row["salaried"] == len(values)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert rank_error(values, q, row[name]) <= 0.01 * len(values)


def test_one_month_is_renewed_without_the_others(spark, tmp_path):
    path, month = str(tmp_path / "sketches"), F.col("month")
    jan, feb = date(2025, 1, 1), date(2025, 2, 1)
    store_month_sketches(spark.createDataFrame([(jan, 1), (jan, 2), (feb, 10)], "month date, pay long"), month, "pay", path)
    store_month_sketches(spark.createDataFrame([(feb, 20), (feb, 30), (feb, None)], "month date, pay long"), month, "pay", path, run=1)
    assert sorted(map(tuple, span_quantiles(spark, path, {"top": 1.0}).collect())) == [(jan, jan, 2, 2), (jan, feb, 4, 30), (feb, feb, 2, 30)]
