"""Alert grouping and digests over small hand-built pairs (names are made up for the test)."""

from pyspark.sql import functions as F

from pulsecity.plans import alerts as A


def _contexts(spark):
    return spark.createDataFrame(
        [("c1", "Show", False, ["COR", "CET"]), ("c2", "Obra", True, ["COR"]), ("c3", "Feira", False, [])],
        "id_contexto string, nome string, city_wide boolean, solicitantes array<string>")


def test_group_alerts_fans_out_groups_and_skips_sent(spark):
    judged = spark.createDataFrame(
        [("r1", "c1", True), ("r1", "c2", True), ("r2", "c1", False), ("r3", "c3", True), ("r4", "c1", True)],
        "id_report string, id_contexto string, is_related boolean")
    assessed = spark.createDataFrame(
        [("r1", "2024-01-31 22:00:00", "t1", "alto"), ("r2", "2024-01-31 22:00:00", "t2", "alto"),
         ("r3", "2024-01-31 22:00:00", "t3", "alto"), ("r4", "2024-01-30 22:00:00", "t4", "alto")],
        "id_report string, ts string, title string, threat_level string"
    ).withColumn("data_report", F.to_timestamp("ts")).withColumn("predicted_time", F.col("data_report"))
    out = A.group_alerts(judged, assessed, _contexts(spark), "2024-02-01 00:00:00").collect()
    got = {(r.subscriber, r.id_report, r.cidade_inteira): r.contextos for r in out}
    # r2 is unrelated, r3's context has no subscriber, r4 is older than the look-back.
    assert got == {("COR", "r1", False): ["c1"], ("CET", "r1", False): ["c1"], ("COR", "r1", True): ["c2"]}
    sent = spark.createDataFrame([(out[0].id_alerta,)], "id_alerta string")
    again = A.group_alerts(judged, assessed, _contexts(spark), "2024-02-01 00:00:00", sent=sent).collect()
    assert len(again) == 2 and out[0].id_alerta not in {r.id_alerta for r in again}


def test_digest_risk_and_dedupe(spark):
    rows = spark.createDataFrame(
        [("r1", "c1", 120, "tiroteio na rua", ["disparo de arma", "fuga"]),
         ("r1", "c2", 40, "tiroteio na rua", ["disparo de arma", "fuga"]),
         ("r2", "c1", 10, "buraco", ["obra"])],
        "id_report string, id_contexto string, distancia_m bigint, descricao string, event_types array<string>"
    ).withColumn("data_report", F.to_timestamp(F.lit("2024-01-31 10:00:00")))
    d = {(r.subscriber, r.id_report): r for r in A.relevance_digests(rows, _contexts(spark)).collect()}
    assert d[("COR", "r1")].contextos == ["Obra — 40 m", "Show — 120 m"] and d[("COR", "r1")].risco == "alto"
    assert d[("CET", "r1")].contextos == ["Show — 120 m"] and d[("COR", "r2")].risco == "normal"
    reps = spark.createDataFrame(
        [("a", "Tiro  na rua", "2024-01-02"), ("b", "tiro na rua", "2024-01-01"), ("c", " ", "2024-01-01")],
        "id_report string, descricao string, d string").withColumn("data_report", F.to_timestamp("d"))
    assert [r.id_report for r in A.dedupe_reports(reps).collect()] == ["b"]


class _Related:
    """Finds every report related and places every address; the answers are made up for the test."""

    def __call__(self, prompts):
        return ['{"is_related": true, "event_types": "tiro", "latitude": -22.9, "longitude": -43.2}' for _ in prompts]
