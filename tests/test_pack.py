"""The report pack writes the snapshot and every report table, each as its query returns it."""

from __future__ import annotations

from paylens.plans import pack


def test_report_pack_writes_every_table(spark, sf_small):
    index = {r["report"]: r for r in pack.report_pack(spark, sf_small).collect()}
    assert set(index) == {"clean_snapshot", *pack.PACK}
    for name in ("salary_by_age_band", "gender_gap_tally", "progression_phd", "title_summary"):
        assert index[name]["rows"] == pack.PACK[name](spark, sf_small).count()
    assert index["clean_snapshot"]["rows"] == spark.read.parquet(index["clean_snapshot"]["path"]).count()
