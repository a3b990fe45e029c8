import pytest
from pyspark.sql import functions as F

from pulsecity.operators import quality as Q
from pulsecity.plans import monitoring as M
from pulsecity.plans import readings as R
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_report_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(M.run_readings_quality_report(spark, data_dir), M.READINGS_QUALITY_REPORT_SQL, data_dir)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_freshness_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(M.run_table_freshness(spark, data_dir), M.TABLE_FRESHNESS_SQL, data_dir)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_incremental_latency_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(R.run_latency_base_incremental(spark, data_dir), R.LATENCY_BASE_INCREMENTAL_SQL, data_dir)


def test_incremental_latency_rerun_adds_nothing(spark, sf001, tmp_path):
    target = str(tmp_path / "latency")
    first = R.run_latency_base_incremental(spark, sf001, target).count()
    clean = R.load_clean_readings(spark, sf001)
    again = R.append_latency_base(spark, clean, target).count()
    assert first == again


def test_row_checks_count_in_one_pass_and_status(spark):
    df = spark.createDataFrame(
        [(1, "ABC1D23", 10), (2, None, 400), (2, "bad", None), (None, "-------", -1)],
        "id int, placa string, v int")
    checks = [Q.not_null("id"), Q.unique(["id"], Q.WARN),
              Q.matches("placa", ["-------", "[A-Z]{3}[0-9][A-Z0-9][0-9]{2}"]),
              Q.between("v", 0, 300, Q.WARN), Q.no_id_gaps("id")]
    got = {r["check"]: (r["failing"], r["status"]) for r in Q.quality_report(df, checks).collect()}
    assert got == {"id_not_null": (1, "fail"), "id_unique": (2, "warn"),
                   "placa_format": (1, "fail"), "v_range": (2, "warn"), "id_no_gaps": (0, "pass")}
    with pytest.raises(Q.QualityFailure):
        Q.enforce(Q.quality_report(df, checks))


def test_gaps_and_references(spark):
    ids = spark.createDataFrame([("0000001",), ("0000002",), ("0000004",), ("0000007",)], "i string")
    rows = Q.no_id_gaps("i").rows(ids).collect()
    assert sorted(r["i"] for r in rows) == ["0000004", "0000007"]
    parent = spark.createDataFrame([("a",), (None,)], "k string")
    child = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    assert [r["k"] for r in Q.references("k", parent, "k").rows(child).collect()] == ["b"]


def test_stored_failing_rows(spark, tmp_path):
    df = spark.createDataFrame([(1,), (None,)], "id int")
    Q.store_failing_rows(df, [Q.not_null("id")], str(tmp_path))
    back = spark.read.parquet(str(tmp_path / "check=id_not_null"))
    assert back.filter(F.col("id").isNull()).count() == 1 and back.count() == 1


def test_failing_rows_of_row_and_set_rules(spark, tmp_path):
    df = spark.createDataFrame([(1, 5), (1, 900), (None, 900)], "id int, v int")
    Q.store_failing_rows(df, [Q.not_null("id"), Q.between("v", 0, 300), Q.unique(["id"])], str(tmp_path))
    stored = lambda name: spark.read.parquet(str(tmp_path / f"check={name}")).count()
    assert (stored("id_not_null"), stored("v_range"), stored("id_unique")) == (1, 2, 2)
