"""Find texts of poor quality: base rules, then outliers among their language and source.

A text's statistics, transformed to about equal spread, form a vector.  Each language and source
has a minimum-covariance-determinant estimate of where its vectors lie, found by concentration:
keep the nearest part of the vectors, estimate again, and repeat.  A vector with a large
Mahalanobis distance from it is rejected.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.llm.texts import row_key, stored
from pulsecity.sources.tables import load

MIN_WORDS = 50
#: Highest share of words in repeated three-word windows, in per cent.
MAX_REPEATED = 50
#: Share of a group's vectors that its estimate rests on, and how often that part is chosen.
CORE, STEPS = 0.75, 3
#: A smaller group is judged with all small groups of its language, or of all languages.
MIN_GROUP = 100
#: Distance, in robust standard deviations over all directions, beyond which a text is rejected.
LIMIT = 5.0
#: Least standard deviation in a direction, so that a group of like texts does not reject others.
SPREAD = 0.05
_GAP = r"[\x20\x09-\x0D]+"
#: Median of the squared distance of normal vectors with as many directions as there are features.
_CHI2_MEDIAN = 3.357
SIZE = 4  # directions of a vector
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _share(part: str, whole: str) -> Column:
    """A share of a count, as an angle, whose spread hardly depends on the share."""
    ratio = F.least(F.col(part) / F.greatest(F.col(whole), F.lit(1)), F.lit(1.0))
    return F.asin(F.sqrt(ratio))


def _repeated_words() -> Column:
    """Words in three-word windows found twice or more, from ``keyed``: sorted hashes and places."""
    def same(x: Column, i: Column) -> Column:
        return F.coalesce(x["h"] == F.get("keyed", i)["h"], F.lit(False))

    twice = F.filter("keyed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    return F.size(F.array_distinct(F.flatten(F.transform(
        twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))


def text_statistics(rows: DataFrame) -> DataFrame:
    """Replace column ``text`` by counts over the whole text; a null has no words."""
    text = F.coalesce("text", F.lit(""))
    word = F.col("words")
    windows = F.transform(
        F.when(F.size(word) > 2, F.sequence(F.lit(0), F.size(word) - 3))
        .otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(F.get(word, i), F.get(word, i + 1),
                                      F.get(word, i + 2)).alias("h"), i.alias("i")))
    return (rows.withColumn("text", text)
            .withColumn("words", F.filter(F.split("text", _GAP), lambda w: w != ""))
            .withColumn("lines", F.filter(F.split("text", "\n"),
                                          lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
            .withColumn("keyed", F.sort_array(windows))
            .withColumns({
                "n_words": F.size("words").cast("bigint"),
                "word_chars": F.length(F.array_join("words", "")).cast("bigint"),
                "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"),
                "n_repeat_words": _repeated_words().cast("bigint"),
                "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")).cast("bigint"),
                "n_marks": F.regexp_count("text", F.lit(r"[!?.,;:]")).cast("bigint")})
            .drop("text", "words", "lines", "keyed"))


def _vector() -> dict[str, Column]:
    """Word length, and the shares of symbols, capitals and punctuation marks.

    Repeats are left to the base rules: one repeated line is far from the rule, yet no fault.
    """
    return {"x0": F.log(F.greatest(F.col("word_chars") / F.greatest("n_words", F.lit(1)), F.lit(1))),
            "x1": _share("n_symbols", "word_chars"), "x2": _share("n_capitals", "word_chars"),
            "x3": _share("n_marks", "word_chars")}


_X = [f"x{i}" for i in range(SIZE)]
_PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]


def _entry(i: int, j: int) -> str:
    return f"s{min(i, j)}{max(i, j)}"


def _inverse(groups: DataFrame) -> DataFrame:
    """Invert the symmetric matrix in columns ``s00`` to ``s33`` by sweeping each direction."""
    for k in range(SIZE):
        pivot = F.col(_entry(k, k))
        swept = {}
        for i, j in _PAIRS:
            a, b = F.col(_entry(i, k)), F.col(_entry(k, j))
            swept[_entry(i, j)] = (-1 / pivot if i == j == k else a / pivot if j == k else
                                   b / pivot if i == k else F.col(_entry(i, j)) - a * b / pivot)
        groups = groups.withColumns(swept)
    return groups.withColumns({_entry(i, j): -F.col(_entry(i, j)) for i, j in _PAIRS})


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from centre ``m`` under the inverse ``s``."""
    off = [F.col(f"x{i}") - F.col(f"m{i}") for i in range(SIZE)]
    return sum((1 if i == j else 2) * off[i] * off[j] * F.col(_entry(i, j)) for i, j in _PAIRS)


def _groups(vectors: DataFrame) -> DataFrame:
    """``(lang, source, cell)``: whose vectors are judged together; a null counts as a name."""
    size = vectors.groupBy("lang", "source").agg(F.count("*").alias("n"))
    few = (size.where(F.col("n") < MIN_GROUP).groupBy("lang").agg(F.sum("n").alias("few")))
    own, shared = F.concat_ws("\n", F.lit("1"), "lang", "source"), F.concat_ws("\n", F.lit("2"), "lang")
    return size.join(few, "lang", "left").select("lang", "source", F.when(
        F.col("n") >= MIN_GROUP, own).when(F.col("few") >= MIN_GROUP, shared).otherwise("3").alias("cell"))


def _estimate(vectors: DataFrame) -> DataFrame:
    """Per cell: centre, inverse scatter and the median distance, by concentration steps.

    What is computed per cell is stored, so that Spark knows how small it is and does not bring all
    vectors of a cell together to join them with it.
    """
    quarters = vectors.groupBy("cell").agg(*[
        F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in _X])
    start = {f"m{i}": F.get(x, 1) for i, x in enumerate(_X)}
    for i, j in _PAIRS:
        spread = (F.get(_X[i], 2) - F.get(_X[i], 0)) / 1.349
        start[_entry(i, j)] = (1 / (spread * spread + SPREAD**2) if i == j else F.lit(0.0))
    cells = stored(quarters.select("cell", *[c.alias(n) for n, c in start.items()]), "cells")
    for _ in range(STEPS):
        near = vectors.join(cells, "cell").select("cell", *_X, _distance().alias("far"))
        cut = stored(near.groupBy("cell").agg(F.percentile_approx("far", CORE, 1000).alias("cut")), "cuts")
        core = near.join(cut, "cell").where("far <= cut").groupBy("cell").agg(
            *[F.avg(x).alias(f"m{i}") for i, x in enumerate(_X)],
            *[(F.covar_pop(_X[i], _X[j]) + (SPREAD**2 if i == j else 0)).alias(_entry(i, j))
              for i, j in _PAIRS])
        cells = stored(_inverse(core), "cells")
    middle = (vectors.join(cells, "cell").groupBy("cell")
              .agg(F.percentile_approx(_distance(), 0.5, 1000).alias("middle")))
    return stored(cells.join(middle, "cell"), "estimates")


def _judged(docs: DataFrame, id_col: str, text_col: str, lang_col: str,
            source_col: str) -> DataFrame:
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.col(id_col).alias("id"),
                       *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                         for c, n in ((lang_col, "lang"), (source_col, "source"))],
                       F.col(text_col).alias("text"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    counted = stored(text_statistics(rows).withColumn("base_failed", failed)
                     .withColumns(_vector()), "statistics")
    passed = counted.where("not base_failed")
    cells = stored(_groups(passed), "groups")
    vectors = passed.join(cells, ["lang", "source"])
    estimate = _estimate(vectors.select("cell", *_X))
    scale = F.greatest(F.col("middle") / _CHI2_MEDIAN, F.lit(1.0))
    far = counted.join(cells, ["lang", "source"], "left").join(estimate, "cell", "left")
    distance = F.when(~F.col("base_failed"), F.sqrt(F.greatest(_distance() / scale, F.lit(0.0))))
    return far.select("row", "id", *_COUNTS, "base_failed", distance.alias("distance"), (
        ~F.col("base_failed") & (F.coalesce(distance, F.lit(0.0)) <= LIMIT)).alias("kept"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``distance`` and ``kept``.

    A null text has no words and fails.  A null language or source is a group like any other.
    Documents that fail the base rules have no distance and do not shape the estimates.
    """
    out = _judged(docs, id_col, text_col, lang_col, source_col)
    return out.drop("row").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    good = _judged(docs, id_col, text_col, lang_col, source_col).where("kept").select("row")
    return docs.join(good, row_key(id_col, text_col) == good["row"], "left_semi")


def run_judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_quality(load(spark, data_dir, "documents"))
