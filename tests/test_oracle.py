"""Every query with reference SQL returns what the SQL returns, on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from paylens.plans import breakdowns, comparisons, curves, ingest, reports, statistics, streams
from tests.oracle import duck, duck_rows, rows_equal, spark_rows

MODULES = (reports, breakdowns, comparisons, curves, statistics, ingest, streams)
# Least-squares and correlation figures come from different floating-point algorithms.
LOOSE = {"salary_correlations", "salary_experience_slope_by_title"}


def _cases():
    for mod in MODULES:
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                yield pytest.param(mod, name, getattr(mod, attr), id=name)


@pytest.fixture(scope="module")
def connections(sf_small, odd):
    return {"sf0.001": (sf_small, duck(sf_small)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,name,sql", list(_cases()))
def test_query_matches_reference_sql(spark, connections, which, mod, name, sql):
    import tests.oracle as oracle

    folder, con = connections[which]
    oracle.TOL = 1e-7 if name in LOOSE else 1e-9
    got = spark_rows(getattr(mod, name)(spark, folder))
    want = duck_rows(con, sql)
    assert rows_equal(got, want) is None, rows_equal(got, want)
