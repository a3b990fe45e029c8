"""The report classifier on the reviewed reports."""

import pytest
from pyspark.sql import functions as F

from pulsecity.plans import classifier as K
from pulsecity.session import scratch_path


@pytest.fixture(scope="module")
def reviewed(spark, sf001):
    return K._reviewed(spark, sf001).cache()


@pytest.fixture(scope="module")
def model(reviewed):
    return K.train(reviewed.filter("amostra = 'treino'"))


def test_held_out_reports_are_judged_well(model, reviewed):
    test = reviewed.filter("amostra = 'teste' AND texto IS NOT NULL AND seguranca IS NOT NULL AND categorias IS NOT NULL")
    rows = model.classify(test).collect()
    assert sum(r["seguranca_prevista"] == r["seguranca"] for r in rows) >= 0.9 * len(rows)
    right = sum(len(set(r["categorias"]) & set(r["categorias_previstas"])) for r in rows)
    assert right >= 0.9 * sum(len(r["categorias_previstas"]) for r in rows)
    assert right >= 0.9 * sum(len(set(r["categorias"])) for r in rows)
    by_label = {r["label"]: r for r in K.quality(model, test).collect()}
    assert by_label.keys() == model.thresholds.keys()
    assert sum(r["right"] for label, r in by_label.items() if label != K.SAFETY) == right


def test_case_and_blanks_and_a_stored_model(spark, model, reviewed):
    path = scratch_path(spark, "classifier_test")
    model.save(spark, path)
    stored = K.ReportClassifier.load(spark, path)
    some = reviewed.limit(40).select("texto")
    judged = lambda m, df: {r["texto"].lower(): (r["seguranca_prevista"], r["categorias_previstas"])
                            for r in m.classify(df).collect()}
    want = judged(model, some)
    assert judged(stored, some.select(F.upper("texto").alias("texto"))) == want
    odd = spark.createDataFrame([(None,), ("",), (" .. ",)], "texto string")
    assert all(r["seguranca_prevista"] is False and r["categorias_previstas"] == [] for r in model.classify(odd).collect())
