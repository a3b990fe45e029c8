"""Delete runs of lines that already stood earlier, found by winnowing.

The least hash of every window of lines is a fingerprint, so any run as long as a window shares at
least one with each of its copies.  Windows with a shared fingerprint are compared whole; where
several in a row repeat earlier ones, together they cover the run to both its ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.llm.texts import row_key, stored
from pulsecity.sources.tables import load

#: Lines in a window: any run of so many lines is found, however short they are.
WINDOW = 3
#: Words that make a run of fewer lines long enough to be found.
LONG = 50
#: A word; in scripts that put no spaces between words, each character counts.
_ALONE = (r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
          r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}")
WORD = rf"[{_ALONE}]|[^\s{_ALONE}]++"


def _windows(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Every window of lines with a word: fingerprint, hash, and the numbers of its lines.

    Fewer lines are a window too if they have ``LONG`` words together or are the whole text.
    """
    line = F.transform(F.split(text_col, "\n"), lambda x, i: F.struct(
        F.xxhash64(F.trim(x)).alias("h"), i.alias("i"), F.regexp_count(x, F.lit(WORD)).alias("words")))
    lines = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"),
                        F.filter(line, lambda x: x["words"] > 0).alias("lines"))
    lines = lines.select(
        "id", "row", "lines", F.col("lines.h").alias("hashes"), F.col("lines.words").alias("words"))

    def windows(size: int) -> Column:
        def counts(at: Column) -> Column:
            fits = at + size <= F.size("lines")
            if size == window:
                return fits
            words = sum((F.get("words", at + i) for i in range(1, size)), F.get("words", at))
            return fits & ((words >= LONG) | (F.size("lines") == size))

        starts = F.filter(F.transform("hashes", lambda _, at: at), counts)
        return F.transform(starts, lambda at: F.struct(
            F.array_min(F.slice("hashes", at + 1, size)).alias("fingerprint"),
            F.xxhash64(F.slice("hashes", at + 1, size)).alias("window"),
            F.slice("lines.i", at + 1, size).alias("lines")))

    every = F.concat(*[windows(size) for size in range(1, window + 1)])
    # A plain explode makes Spark build the windows twice, first to filter out empty arrays.
    return (lines.select("id", "row", F.explode_outer(every).alias("w")).where("w is not null")
            .select("id", "row", "w.*"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """``(row, lines)``: the numbers of lines, by row key, in windows that stood earlier.

    Earlier is a smaller id or, in one document, a smaller line number; rows without an id come
    last.  Of rows with equal id and text, which share a key, each keeps its lines.
    """
    found = stored(_windows(docs, id_col, text_col, window), "line_windows")
    shared = found.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1")
    near = found.join(shared, "fingerprint", "left_semi").withColumn(
        "place", F.struct(F.col("id").isNull().alias("last"), F.col("id").alias("id"),
                          F.col("row").alias("row"), F.get("lines", F.lit(0)).alias("line")))
    first = near.groupBy("window").agg(F.min("place").alias("first"))
    return (near.join(first, "window").where("place > first").select("row", F.explode("lines").alias("i"))
            .groupBy("row").agg(F.collect_set("i").alias("lines")))


def drop_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       window: int = WINDOW) -> DataFrame:
    """All rows and columns of ``docs``, the text without its repeated runs of lines.

    A text that stood earlier as a whole becomes empty; a null stays null.
    """
    lost = repeated_lines(docs, id_col, text_col, window)
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    text = names[text_col]
    rows = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()],
                       row_key(id_col, text_col).alias("row")).join(lost, "row", "left")
    split = rows.withColumn("parts", F.when(F.col("lines").isNotNull(), F.split(text, "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "lines")
    kept = F.array_join(F.transform(F.array_sort(left), lambda i: F.get("parts", i)), "\n")
    return split.withColumn(text, F.when(F.col("lines").isNull(), F.col(text)).otherwise(kept)).select(
        *[F.col(n).alias(c) for c, n in names.items()])


def run_drop_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated runs, with its line counts before and after."""
    def lines(text: str):
        return F.coalesce(F.size(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"\S"))), F.lit(0))

    docs = load(spark, data_dir, "documents").select("doc_id", "text", lines("text").alias("n_lines"))
    return drop_repeated_runs(docs).select("doc_id", "n_lines", lines("text").alias("n_kept"), "text")
