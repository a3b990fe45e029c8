"""Incidents followed at a paged service; the answers are made up for the test."""

import json

from pulsecity.sources.feed import register_feed
from pulsecity.streaming.incidents import follow_incidents, pages_that_failed


def test_incidents_sent_again_keep_their_first_load_time(spark, tmp_path):
    landed = spark.createDataFrame(
        [], "id string, latitude double, longitude double, address string, timestamp_insercao timestamp_ntz").schema
    answers = tmp_path / "answers"

    def connect():
        pages = json.loads(answers.read_text())

        def fetch(page):
            records = pages[page - 1] if page <= len(pages) else []
            if records is None:
                raise ConnectionError("down")
            return json.dumps(records)
        return fetch

    def follow(pages):
        answers.write_text(json.dumps(pages))
        register_feed(spark, "made_up_incidents", connect, retries=1)
        rows = follow_incidents(spark, "made_up_incidents", landed, str(tmp_path / "store")).collect()
        failed = pages_that_failed(spark, str(tmp_path / "store"))
        return {r["id"]: r for r in rows}, sorted(r["page"] for r in failed.collect()) if failed else None

    a = {"id": "a", "latitude": "--22.5", "longitude": "-43.1", "address": "old"}
    b = {"id": "b", "latitude": "x", "longitude": None}
    rows, failed = follow([[a, b], None, [{"id": None}]])
    assert (rows["a"]["latitude"], rows["a"]["longitude"], rows["b"]["latitude"], len(rows)) == (-22.5, -43.1, None, 2)
    assert failed == [2]
    later, failed = follow([[a, b], None, [{"id": None}, a | {"address": "new"}, {"id": "c"}]])
    assert later["a"]["address"] == "new" and later["a"]["timestamp_insercao"] == rows["a"]["timestamp_insercao"]
    assert later["c"]["timestamp_insercao"] > rows["a"]["timestamp_insercao"] and failed == [2]
