"""Enrichment operators with small in-test models (their answers are made up for the test)."""

import json
import threading

from pyspark.sql import functions as F

from pulsecity.operators.enrich import comma_list, infer, render_prompt
from pulsecity.plans import enrichment as E


class Flaky:
    """Fails on its first call in each task, then answers with the prompt length."""

    def __init__(self):
        self.calls = 0

    def __call__(self, prompts):
        self.calls += 1
        if self.calls == 1:
            raise ConnectionError("busy")
        return [{"text": str(len(p)), "finish_reason": "stop", "input_tokens": len(p), "output_tokens": 1}
                for p in prompts]


class Broken:
    def __call__(self, prompts):
        raise TimeoutError("down")


class Fixed:
    def __init__(self, answer):
        self.answer = answer

    def __call__(self, prompts):
        return [self.answer for _ in prompts]


class Thread:
    """Answers with the name of the thread it is called in."""

    def __call__(self, prompts):
        return [threading.current_thread().name for _ in prompts]


def test_single_calls_stay_in_the_thread_of_their_task(spark):
    df = spark.range(20).select("id", F.lit("x").alias("t"))
    assert {r["response"] for r in infer(df, ["id"], F.col("t"), Thread, batch_size=4).collect()} == {"MainThread"}


def test_infer_retries_and_keeps_keys(spark):
    df = spark.createDataFrame([(str(i), "x" * i) for i in range(1, 25)] + [("blank", " ")], "k string, t string")
    out = {r["k"]: r for r in infer(df.repartition(3), ["k"], F.col("t"), Flaky, batch_size=4,
                                    retries=3, wait_s=0).collect()}
    assert len(out) == 25
    assert out["7"]["response"] == "7" and out["7"]["attempts"] in (1, 2) and out["7"]["finish_reason"] == "stop"
    assert out["blank"]["response"] is None and out["blank"]["error"] == "empty prompt"


def test_infer_failure_becomes_error_rows(spark):
    df = spark.createDataFrame([("a", "hello"), ("b", "world")], "k string, t string")
    rows = infer(df, ["k"], F.col("t"), Broken, retries=2, wait_s=0).collect()
    assert all(r["response"] is None and "TimeoutError" in r["error"] and r["attempts"] == 2 for r in rows)


def test_render_prompt_and_comma_list(spark):
    df = spark.createDataFrame([("Ana", None, "a, n/a , ,Não informado,b")], "n string, m string, l string")
    row = df.select(render_prompt("{{\"x\": 1}} {n}-{m}!", {"n": F.col("n"), "m": F.col("m")}).alias("p"),
                    comma_list(F.col("l")).alias("l")).first()
    assert row["p"] == '{"x": 1} Ana-!'
    assert row["l"] == ["a", "b"]


def _reports(spark):
    return spark.createDataFrame(
        [("r1", "tiroteio na avenida"), ("r2", ""), ("r3", None)], "id_report string, descricao string"
    ).withColumn("data_report", F.to_timestamp(F.lit("2024-01-10 12:00:00")))


def test_safety_blank_and_errors_are_false(spark):
    answer = json.dumps({"is_related": True, "reason": "arma"})
    got = {r["id_report"]: r["is_safety_related"] for r in
           E.classify_safety(_reports(spark), lambda: Fixed(answer), wait_s=0).collect()}
    assert got == {"r1": True, "r2": False, "r3": False}
    broken = E.classify_safety(_reports(spark), Broken, retries=1, wait_s=0).collect()
    assert not any(r["is_safety_related"] for r in broken)


def test_labels_drop_unknown_and_fall_back(spark):
    fenced = "```json\n" + json.dumps({"categorias": ["Terrorismo", "Inventada", "Terrorismo"]}) + "\n```"
    got = {r["id_report"]: r["categorias"] for r in
           E.classify_labels(_reports(spark), lambda: Fixed(fenced), ["Terrorismo", "Outros"], "Outros", wait_s=0).collect()}
    assert got["r1"] == ["Terrorismo"]
    assert got["r2"] == ["Outros"] and got["r3"] == ["Outros"]


def test_entities_are_clean_arrays(spark):
    answer = json.dumps({"event_types": "tiroteio, N/A", "places": "não informado", "people": "",
                         "event_time": "não informado", "reasoning": "ok"})
    r = E.extract_entities(_reports(spark), lambda: Fixed(answer), wait_s=0).filter("id_report = 'r1'").first()
    assert r["event_types"] == ["tiroteio"] and r["places"] == [] and r["people"] == []
    assert r["event_time"] is None and r["reasoning"] == "ok"


def test_assessment_predicts_time_and_skips_assessed(spark):
    answer = json.dumps({"topic": "t", "scope": "local", "threat_level": "ALTO", "title": "x", "minutes_ahead": 90})
    reports = _reports(spark).withColumn("id_source", F.lit("DD")).withColumn("logradouro", F.lit("Rua A")) \
        .withColumn("numero_logradouro", F.lit("1")).withColumn("tipo_subtipo", F.lit(None).cast(
            "array<struct<tipo:string,subtipo:array<string>>>"))
    done = spark.createDataFrame([("r3",)], "id_report string")
    rows = {r["id_report"]: r for r in E.assess_reports(reports, lambda: Fixed(answer), done, wait_s=0).collect()}
    assert set(rows) == {"r1", "r2"}
    assert rows["r1"]["threat_level"] == "alto"
    assert str(rows["r1"]["predicted_time"]) == "2024-01-10 13:30:00"


def test_geocoder_looks_up_each_address_once_and_fills_gaps(spark):
    seen = []

    class Count:
        def __call__(self, addresses):
            seen.extend(addresses)
            return [json.dumps({"latitude": -22.9, "longitude": -43.2, "formatted_address": a, "state": "PS"})
                    if a.startswith("Rua") else None for a in addresses]

    df = spark.createDataFrame([("Rua A", None, None), ("Rua A", 1.0, 2.0), ("Beco", None, None)],
                               "address string, latitude double, longitude double")
    found = E.geocode_addresses(df.coalesce(1), "address", Count, wait_s=0)
    filled = {(r["address"], r["latitude"]) for r in E.fill_coordinates(df, "address", found).collect()}
    assert filled == {("Rua A", -22.9), ("Rua A", 1.0), ("Beco", None)}
    zero = {r["address"]: r["latitude"] for r in
            E.geocode_addresses(df, "address", Count, miss_as_zero=True, wait_s=0).collect()}
    assert zero == {"Rua A": -22.9, "Beco": 0.0}


def test_run_statistics(spark):
    # Made-up run results.
    usage = spark.createDataFrame(
        [("a", None, "stop", 100, 10, 1), ("b", "TimeoutError: down", None, None, None, 5), ("c", None, "stop", 50, 30, 2)],
        "id_report string, error string, finish_reason string, input_tokens bigint, output_tokens bigint, attempts int")
    u = E.usage_stats(usage, price_in_per_1k=1.0, price_out_per_1k=2.0).first()
    assert (u["requests"], u["failed"], u["attempts"], u["input_tokens"], u["output_tokens"]) == (3, 1, 8, 150, 40)
    assert abs(u["cost"] - (0.150 + 0.080)) < 1e-9 and abs(u["mean_tokens"] - 190 / 3) < 1e-9

    labelled = spark.createDataFrame([("a", ["x", "y"]), ("b", ["y"]), ("c", ["z", "y", "x"]), ("d", ["w"])],
                                     "id_report string, categorias array<string>")
    assert [tuple(r) for r in E.top_labels(labelled, n=3).orderBy("rank").collect()] == \
        [(1, "y", 3), (2, "x", 2), (3, "w", 1)]

    safety = spark.createDataFrame([("a", True), ("b", False), ("c", True), ("d", False)],
                                   "id_report string, is_safety_related boolean")
    entities = spark.createDataFrame([("a", ["tiro"], ["rua"], []), ("b", ["tiro", "roubo"], [], ["idoso"])],
                                     "id_report string, event_types array<string>, places array<string>, "
                                     "people array<string>")
    stats = {r["statistic"]: r["value"] for r in E.classification_summary(safety, entities).collect()}
    assert stats == {"reports": 4.0, "safety_related_share": 0.5, "distinct_event_types": 2.0,
                     "places_per_report": 0.5, "people_per_report": 0.5, "event_types_per_report": 1.5}


def test_calls_in_flight_keep_rows_in_place_and_share_a_rate(spark, tmp_path):
    def slow():
        import time

        def client(prompts):
            begin = time.time()
            time.sleep(0.3)
            if "p7" in prompts:
                raise ConnectionError("busy")
            return [f"{p} {begin} {time.time()}" for p in prompts]
        return client

    def spans(**limits):
        src = spark.range(0, 12, 1, 1).select("id", F.concat(F.lit("p"), F.col("id")).alias("text"))
        rows = infer(src, ["id"], F.col("text"), slow, batch_size=1, retries=2, wait_s=0, **limits).collect()
        assert [r["id"] for r in rows if r["error"]] == [7] and rows[7]["attempts"] == 2
        answers = [(r["id"], *r["response"].split()) for r in rows if not r["error"]]
        assert all(p == f"p{i}" for i, p, *_ in answers) and len(answers) == 11
        return sorted((float(a), float(b)) for *_, a, b in answers)

    open_at_once = lambda calls: max(sum(a <= t < b for a, b in calls) for t, _ in calls)
    assert open_at_once(spans()) == 1
    assert 2 <= open_at_once(spans(in_flight=4)) <= 4
    starts = [a for a, _ in spans(in_flight=4, calls_per_s=10)]
    assert starts[-1] - starts[0] > 0.9
