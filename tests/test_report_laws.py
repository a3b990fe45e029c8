"""Laws of the unified report table, its export and its sample."""

import math

from pyspark.sql import functions as F

from pulsecity.plans import reports as P


def test_unified_is_the_union_of_the_feeds(spark, sf001):
    parts = P.report_feeds(spark, sf001)
    unified = P.load_reports(spark, sf001)
    assert unified.count() == sum(p.count() for p in parts)
    per_source = unified.groupBy("id_source", "id_report").count()
    assert per_source.filter(F.col("count") > 1).count() == 0


def test_export_appends_only_unexported_reports_once(spark, sf001, tmp_path):
    path = str(tmp_path / "export")
    first = P.run_export_new_reports(spark, sf001, path)
    reports = P.load_reports(spark, sf001).collect()
    cut = P.EXPORTED_BEFORE_UTC
    exported = {r["id_report"] for r in reports if str(r["data_report"]) < cut}
    want = sorted(r["id_report"] for r in reports if r["id_report"] not in exported)
    got = first.collect()
    assert sorted(r["id_report"] for r in got) == want
    by_id = {r["id_report"]: r for r in reports}
    for r in got[:50]:
        src = by_id[r["id_report"]]
        assert r["data_report"] == src["data_report"].strftime("%Y-%m-%d %H:%M:%S")
        assert (r["latitude"] is None) == (src["latitude"] is None)
        if r["latitude"] is not None:
            assert float(r["latitude"]) == src["latitude"]
    assert P.run_export_new_reports(spark, sf001, path).count() == 0


def test_sample_is_a_stable_subset_of_about_a_tenth(spark, sf001):
    reports = P.load_reports(spark, sf001)
    n = reports.count()
    sample = P.sample_reports(reports)
    ids = [r["id_report"] for r in sample.collect()]
    assert len(ids) == len(set(ids))
    assert abs(len(ids) - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 5
    assert set(ids) <= {r["id_report"] for r in reports.collect()}
    half = reports.filter(F.col("id_source") != "DD")
    from_half = {r["id_report"] for r in P.sample_reports(half).collect()}
    assert from_half == {i for i in ids if not i.startswith("DD")}
