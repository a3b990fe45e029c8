"""A text classifier learnt from reviewed reports: public safety or not, and which categories.

Words are hashed into features and every label has a logistic regression of its own, fitted by Spark
over all reviewed rows.  A label's threshold is the one with the best F1 on rows kept back from a first
fit; the stored model is then fitted on all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.functions.text import strip_accents
from pulsecity.plans.reports import load_reports
from pulsecity.session import scratch_path
from pulsecity.sources.tables import load, write_table

#: Hashed features, strength of the penalty and passes over the rows.
FEATURES, PENALTY, PASSES = 1 << 14, 0.005, 15
#: Thresholds that are tried; every fifth text, by its hash, is kept back for that.
THRESHOLDS = [x / 20 for x in range(3, 18)]
HELD_BACK = 5
#: The name of the public safety flag among the labels.
SAFETY = "seguranca"


def _words(text: Column) -> Column:
    """Distinct words without case and accents."""
    words = F.split(F.lower(strip_accents(F.upper(F.coalesce(text, F.lit(""))))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


@dataclass
class ReportClassifier:
    """Labels with their thresholds, and the fitted Spark model that scores them."""

    thresholds: dict[str, float]
    model: PipelineModel

    def scores(self, df: DataFrame, text_col: str) -> DataFrame:
        """``df`` and a map ``label_scores`` from each label to its probability."""
        names = df.columns
        out = self.model.transform(df.withColumn("_words", _words(F.col(text_col))))
        pairs = [x for i, label in enumerate(self.thresholds)
                 for x in (F.lit(label), vector_to_array(F.col(f"_p{i}"))[1])]
        return out.select(*names, F.create_map(*pairs).alias("label_scores"))

    def classify(self, df: DataFrame, text_col: str = "texto") -> DataFrame:
        """``df`` with ``seguranca_prevista`` and the sorted ``categorias_previstas``.

        A null or blank text gives false and no category.  Texts that differ in case only are equal.
        """
        least = F.create_map(*[F.lit(x) for pair in self.thresholds.items() for x in pair])
        found = F.map_keys(F.map_filter("label_scores", lambda label, p: p >= least[label]))
        found = F.when(F.size(_words(F.col(text_col))) > 0, found).otherwise(F.array().cast("array<string>"))
        return (self.scores(df, text_col).withColumn("_found", found)
                .withColumn("seguranca_prevista", F.array_contains("_found", SAFETY))
                .withColumn("categorias_previstas", F.array_sort(F.array_except("_found", F.array(F.lit(SAFETY)))))
                .drop("_found"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().save(f"{path}/model")
        rows = [(i, label, t) for i, (label, t) in enumerate(self.thresholds.items())]
        write_table(spark.createDataFrame(rows, "place int, label string, threshold double"), f"{path}/labels")

    @staticmethod
    def load(spark: SparkSession, path: str) -> ReportClassifier:
        rows = spark.read.parquet(f"{path}/labels").orderBy("place").collect()
        return ReportClassifier({r["label"]: r["threshold"] for r in rows}, PipelineModel.load(f"{path}/model"))


def _true_labels(flag: str, categories: str) -> Column:
    """All labels a reviewed row carries, the safety flag among them."""
    return F.concat(F.col(categories), F.when(F.col(flag), F.array(F.lit(SAFETY))).otherwise(F.array()))


def _fit(rows: DataFrame, labels: list[str]) -> PipelineModel:
    for i, label in enumerate(labels):
        rows = rows.withColumn(f"_y{i}", F.array_contains("_labels", label).cast("double"))
    stages = [HashingTF(numFeatures=FEATURES, binary=True, inputCol="_words", outputCol="_features")]
    stages += [LogisticRegression(featuresCol="_features", labelCol=f"_y{i}", probabilityCol=f"_p{i}",
                                  rawPredictionCol=f"_r{i}", predictionCol=f"_c{i}", regParam=PENALTY,
                                  maxIter=PASSES) for i in range(len(labels))]
    return Pipeline(stages=stages).fit(rows)


def _counts(scored: DataFrame, thresholds: Column) -> DataFrame:
    """Right, wrong and missed rows by label and threshold; ``thresholds`` is an array for each ``label``."""
    rows = (scored.select("_labels", F.explode("label_scores").alias("label", "p"))
            .select("*", F.explode(thresholds).alias("threshold")))
    true, found = F.array_contains("_labels", F.col("label")), F.col("p") >= F.col("threshold")
    return rows.groupBy("label", "threshold").agg(F.count_if(true & found).alias("right"), F.count_if(~true & found).alias("wrong"),
                                 F.count_if(true & ~found).alias("missed"))


def train(reviewed: DataFrame, text_col: str = "texto", flag: str = "seguranca",
          categories: str = "categorias") -> ReportClassifier:
    """Learn from reviewed rows; rows without text or labels teach nothing."""
    rows = (reviewed.filter(F.col(text_col).isNotNull() & F.col(flag).isNotNull() & F.col(categories).isNotNull())
            .select(_words(F.col(text_col)).alias("_words"), _true_labels(flag, categories).alias("_labels"),
                    F.col(text_col).alias("_text")).cache())
    names = rows.select(F.explode("_labels").alias("label")).distinct().collect()
    labels = [SAFETY, *sorted({r["label"] for r in names if r["label"] is not None} - {SAFETY})]
    kept_back = F.pmod(F.xxhash64(F.array_join("_words", " ")), F.lit(HELD_BACK)) == 0
    trial = ReportClassifier(dict.fromkeys(labels, 0.5), _fit(rows.filter(~kept_back), labels))
    counts = _counts(trial.scores(rows.filter(kept_back).drop("_words"), "_text"), F.array(*map(F.lit, THRESHOLDS)))
    f1 = 2 * F.col("right") / F.greatest(2 * F.col("right") + F.col("wrong") + F.col("missed"), F.lit(1))
    middle = -F.abs(F.col("threshold") - 0.5)  # decides between thresholds that do equally well
    best = counts.groupBy("label").agg(F.max(F.struct(f1, middle, "threshold"))["threshold"].alias("threshold"))
    found = {r["label"]: r["threshold"] for r in best.collect()}
    out = ReportClassifier({label: found.get(label, 0.5) for label in labels}, _fit(rows, labels))
    rows.unpersist()
    return out


def quality(classifier: ReportClassifier, reviewed: DataFrame, text_col: str = "texto", flag: str = "seguranca",
            categories: str = "categorias") -> DataFrame:
    """``label, right, wrong, missed, precision, recall`` over reviewed rows that have text and labels."""
    rows = reviewed.filter(F.col(text_col).isNotNull() & F.col(flag).isNotNull() & F.col(categories).isNotNull())
    scored = classifier.scores(rows.withColumn("_labels", _true_labels(flag, categories)), text_col)
    least = F.create_map(*[F.lit(x) for pair in classifier.thresholds.items() for x in pair])
    counts = _counts(scored, F.array(least[F.col("label")])).drop("threshold")
    share = lambda other: F.col("right") / F.nullif(F.col("right") + F.col(other), F.lit(0))
    return counts.withColumn("precision", share("wrong")).withColumn("recall", share("missed"))


def _reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    return (load(spark, data_dir, "city_lists").filter(F.col("labelled_reports").isNotNull())
            .select("linha", "labelled_reports.*"))


def run_train_report_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, store the model and its quality on the held-out reports, and judge those."""
    reviewed = _reviewed(spark, data_dir)
    classifier, test = train(reviewed.filter("amostra = 'treino'")), reviewed.filter("amostra = 'teste'")
    path = scratch_path(spark, "report_classifier")
    classifier.save(spark, path)
    write_table(quality(classifier, test), f"{path}/quality")
    return classifier.classify(test).select("linha", "id", "seguranca_prevista", "categorias_previstas")


def _classified_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    classifier = train(_reviewed(spark, data_dir).filter("amostra = 'treino'"))
    return classifier.classify(load_reports(spark, data_dir).select("id_report", "descricao"), "descricao")


def run_safety_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each report concerns public safety, with the classifier's certainty as the reason."""
    reason = F.format_string("probability %.2f", F.col("label_scores")[SAFETY])
    return _classified_reports(spark, data_dir).select(
        "id_report", F.col("seguranca_prevista").alias("is_safety_related"), reason.alias("reason"))


def run_report_category_labels(spark: SparkSession, data_dir: str, fallback: str = "Outros") -> DataFrame:
    """The categories of each report, or ``fallback`` if it has none."""
    found = F.col("categorias_previstas")
    return _classified_reports(spark, data_dir).select(
        "id_report", F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(fallback))).alias("categorias"))
