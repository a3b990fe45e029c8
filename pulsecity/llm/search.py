"""Rank documents for queries by BM25 over whole texts, skipping those that cannot be among the best.

A document's impacts (what each of its terms would add to a score) fold into a short sketch: every
coordinate keeps the greatest impact of the terms hashed to it.  Looking a query's terms up there
gives an upper bound of the score, for all queries and many documents at once.  Documents are then
scored exactly by falling bound, until the bound is below the last place of the query's list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from pulsecity.llm.texts import mix, word_chunks
from pulsecity.sources.tables import load

#: Coordinates of a document's sketch.
COORDINATES = 512
#: Queries are searched in blocks of so many queries and about so many bytes.
QUERIES, QUERY_BYTES = 1000, 1 << 20
#: Documents scored exactly at once for one query.
_SCORED = 32

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN = np.arange(256) < 0x80
BETWEEN[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = False


class Block(NamedTuple):
    """Queries that are searched together."""

    ids: list
    terms: np.ndarray  # the hashes of all their terms, sorted
    of_query: list[np.ndarray]  # each query's terms as places in ``terms``
    times: list[np.ndarray]  # and how often it has them


class Statistics(NamedTuple):
    """What scores need to know about the whole corpus."""

    texts: int  # with at least one term
    length: int  # terms of all texts
    weight: np.ndarray  # of each term of the block


def _block(ids: list, texts: list[str]) -> Block:
    hashes = [np.zeros(0, dtype=np.uint64)] * len(texts)
    for words in word_chunks(pa.array(texts, type=pa.string()), lower=True, between=BETWEEN):
        for row in range(words.first, words.last):
            begin, end = words.bounds[row - words.first: row - words.first + 2]
            hashes[row] = words.hash[begin:end]
    terms = np.unique(np.concatenate(hashes))
    own = [np.unique(np.searchsorted(terms, h), return_counts=True) for h in hashes]
    return Block(ids, terms, [t for t, _ in own], [n for _, n in own])


def _blocks(queries: DataFrame) -> Iterator[Block]:
    """The queries in bounded blocks, fetched one partition after another."""
    ids, texts, size = [], [], 0
    for row in queries.toLocalIterator():
        if ids and (len(ids) == QUERIES or size > QUERY_BYTES):
            yield _block(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
    if ids:
        yield _block(ids, texts)


def _matches(words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of row and term for the block's terms in a chunk, and how often each occurs."""
    at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == words.hash)
    return np.unique(words.rows()[hit] * len(terms) + at[hit], return_counts=True)


def _statistics(texts: DataFrame, terms: np.ndarray) -> Statistics:
    """One pass over all texts; the driver gets one number per term of the block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, filled, length = np.zeros(len(terms), dtype=np.int64), 0, 0
        for b in batches:
            for words in word_chunks(b["text"], lower=True, between=BETWEEN):
                keys, _ = _matches(words, terms)
                having += np.bincount(keys % len(terms), minlength=len(terms))
                filled += int((np.diff(words.bounds) > 0).sum())
                length += len(words.hash)
        at = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, [-1, -2])), pa.array(np.append(having[at], [filled, length]))],
            names=["at", "n"])

    found = (texts.select("text").mapInArrow(count, "at bigint, n bigint").groupBy("at")
             .agg(F.sum("n").alias("n")).toPandas())
    n = dict(zip(found["at"].tolist(), found["n"].tolist()))
    filled = n.get(-1, 0)
    weight = [math.floor(1000 * math.log((2 * filled + 2) / (2 * n.get(i, 0) + 1))) for i in range(len(terms))]
    return Statistics(filled, n.get(-2, 0), np.array(weight, dtype=np.int64))


def _impacts(words, keys: np.ndarray, tf: np.ndarray, stats: Statistics) -> np.ndarray:
    """What each match adds to a score: BM25 with k1 = 0.8 and b = 0.75, in whole numbers."""
    length = np.diff(words.bounds)
    norm = 25 + 75 * length * stats.texts // max(stats.length, 1)
    row, term = np.divmod(keys, len(stats.weight))
    return stats.weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[row]))


class _Best:
    """The best documents of one query so far; equal scores go by rising id, nulls first."""

    def __init__(self, k: int):
        self.k, self.rows, self.least = k, [], 1

    def add(self, scores: list[int], ids: list) -> None:
        self.rows += [((-s, i is not None, i if i is not None else 0), i) for s, i in zip(scores, ids)]
        self.rows.sort(key=lambda r: r[0])
        del self.rows[self.k:]
        if len(self.rows) == self.k:
            self.least = -self.rows[-1][0][0]


def _search(texts: DataFrame, block: Block, stats: Statistics, k: int, kinds: list[StructField]) -> DataFrame:
    """Each partition's best documents of every query: ``(item, query, id, score)``."""
    coordinate = (mix(block.terms) % np.uint64(COORDINATES)).astype(np.int64)
    schema = StructType([StructField("item", IntegerType()), *kinds, StructField("score", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, best = len(block.terms), [_Best(k) for _ in block.ids]
        asked = np.zeros((COORDINATES, len(block.ids)))
        for q, (terms, times) in enumerate(zip(block.of_query, block.times)):
            np.add.at(asked[:, q], coordinate[terms], times)
        ids = pa.nulls(0)
        for b in batches:
            ids = b["id"]
            for words in word_chunks(b["text"], lower=True, between=BETWEEN):
                keys, tf = _matches(words, block.terms)
                impact = _impacts(words, keys, tf, stats)
                rows, term = np.divmod(keys, n)
                full, row = np.unique(rows, return_inverse=True)  # texts that share a term with any query
                sketch = np.zeros(len(full) * COORDINATES)
                np.maximum.at(sketch, row * COORDINATES + coordinate[term], impact)
                bound = sketch.reshape(-1, COORDINATES) @ asked  # whole numbers, so exact
                for q in np.flatnonzero((bound >= [x.least for x in best]).any(axis=0)).tolist():
                    some = np.flatnonzero(bound[:, q] >= best[q].least)
                    some = some[np.argsort(-bound[some, q], kind="stable")]
                    for at in range(0, len(some), _SCORED):
                        now = some[at: at + _SCORED]
                        if bound[now[0], q] < best[q].least:
                            break
                        wanted = full[now][:, None] * n + block.of_query[q]
                        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                        score = np.where(keys[place] == wanted, impact[place], 0) @ block.times[q]
                        good = score >= best[q].least
                        best[q].add(score[good].tolist(),
                                    ids.take(pa.array(full[now][good] + words.first)).to_pylist())
        found = [(q, block.ids[q], i, -key[0]) for q, x in enumerate(best) for key, i in x.rows]
        if found:
            item, query, doc, score = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(item, pa.int32()), pa.array(query), pa.array(doc, type=ids.type), pa.array(score, pa.int64())],
                names=schema.names)

    return texts.mapInArrow(run, schema)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: ``(query_id, rank, id, score)``, best first.

    Terms are compared by 64-bit hashes of the words, A-Z folded.  Only scores above 0 are listed;
    equal scores rank by rising id.  A null or blank text is never found and a null or blank query
    finds nothing.  Repeated rows of ``docs`` are found like different ones, repeated rows of
    ``queries`` count once.  Every block of queries reads the documents twice.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = (queries.select(F.col(query_id_col).alias("query"), F.col(query_text_col).alias("text"))
             .filter(F.col("text").isNotNull()).distinct())
    kinds = [StructField("query", asked.schema["query"].dataType), StructField("id", texts.schema["id"].dataType)]
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("id"))
    parts = []
    for block in _blocks(asked):
        if len(block.terms):
            found = _search(texts, block, _statistics(texts, block.terms), k, kinds)
            parts.append(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))
    if not parts:
        nothing = StructType([*kinds, StructField("score", LongType()), StructField("rank", IntegerType())])
        parts = [docs.sparkSession.createDataFrame([], nothing)]
    return reduce(DataFrame.unionByName, parts).select(
        F.col("query").alias("query_id"), "rank", "id", "score")


def run_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    found = search(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.toDF("item_id", "rank", "doc_id", "score")
