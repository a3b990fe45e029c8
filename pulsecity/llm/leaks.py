"""Find passages of test sets in documents, and remove the documents.

The windows of all test items form a set of word n-grams, which is sent to every task; the windows
of each document are looked up in it, and hits are verified word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.llm.texts import row_key, stored
from pulsecity.sources.tables import load

WIDTH = 10
#: The set is broadcast up to so many n-grams, of 16 bytes each; a larger one is joined by shuffle.
BROADCAST_GRAMS = 2_000_000
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """Letters, digits and all that is not ASCII, with A-Z folded; a null has no words."""
    low = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(low, _GAP), lambda w: w != "")


def _grams(items: DataFrame, width: int) -> DataFrame:
    """``(hash, size, gram, items)``: each different window and the items that have it."""
    sized = items.withColumn("size", F.least(F.size("words"), F.lit(width))).where("size > 0")
    starts = F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    return (sized.select("item", "size", F.explode(F.transform(
        starts, lambda at: F.slice("words", at, F.col("size")))).alias("gram"))
        .groupBy("size", "gram").agg(F.collect_set("item").alias("items"))
        .withColumn("hash", F.xxhash64("gram")))


def find_leaks(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text",
               width: int = WIDTH) -> DataFrame:
    """One row per document: ``(row, id, n_words, n_hit, items)``.

    ``n_hit`` counts the words inside any occurrence of a test window, ``items`` lists the items, as
    text in order, whose windows occur.  An item of fewer than ``width`` words is one window; one
    without words is none.  Items with the same id count once.
    """
    items = tests.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                         _words(item_text_col).alias("words"))
    grams = stored(_grams(items, width), "grams")
    sizes = [r["size"] for r in grams.select("size").distinct().collect()]  # at most ``width``
    keys = grams.select("hash").distinct()
    small = grams.count() <= BROADCAST_GRAMS
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.col(id_col).alias("id"),
                       _words(text_col).alias("words"))
    out = rows.select("row", "id", F.size("words").cast("bigint").alias("n_words"))
    split = rows.select("row", "words")

    def hashes(size: int) -> Column:
        starts = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.size("words") - size + 1))
        return F.transform(starts, lambda at: F.xxhash64(F.slice("words", at, size)))

    # Hashes get a column of their own, so the words stay in place, uncopied, until a window is found.
    each = F.posexplode(F.coalesce("hashes", F.array().cast("array<bigint>"))).alias("at", "hash")
    seen = None
    for size in sizes:
        windows = split.select("row", "words", hashes(size).alias("hashes"))
        if small:
            part = windows.select("row", "words", each).join(F.broadcast(keys), "hash", "left_semi")
        else:
            part = windows.select("row", each).join(keys, "hash", "left_semi").distinct().join(split, "row")
        part = part.select("row", (F.col("at") + 1).alias("at"), F.lit(size).alias("size"), "hash",
                           F.slice("words", F.col("at") + 1, size).alias("gram"))
        seen = part if seen is None else seen.union(part)
    if seen is None:
        return out.select("row", "id", "n_words", F.lit(0).cast("bigint").alias("n_hit"),
                          F.array().cast("array<string>").alias("items"))
    # Only ids and counts meet the hits; the texts stay where they are read.
    hits = (seen.join(grams, ["hash", "size", "gram"]).groupBy("row")
            .agg(F.collect_set(F.struct("at", "size", "items")).alias("hits")))
    inside = F.array_distinct(F.flatten(F.transform(
        "hits", lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1))))
    found = hits.select("row", F.size(inside).cast("bigint").alias("n_hit"),
                        F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items"))
    return (out.join(found, "row", "left")
            .select("row", "id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_leaks(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text",
               width: int = WIDTH) -> DataFrame:
    """The rows of ``docs`` in which no window of a test item occurs, with all their columns."""
    found = find_leaks(docs, tests, id_col, text_col, item_col, item_text_col, width)
    leaked = found.where("n_hit > 0").select("row").distinct()
    return docs.join(leaked, row_key(id_col, text_col) == leaked["row"], "left_anti")


def run_find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words inside benchmark passages, and which items they come from."""
    found = find_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit",
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
