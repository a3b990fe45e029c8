"""Score texts with a hierarchical Pitman-Yor model of words and their spelling.

Each text read so far is a Chinese restaurant; its parent, which all texts share, seats a customer
for every text that has a word.  Its dishes come from a spelling model: restaurants for the bytes
that follow a context, each with the next shorter context's restaurant as its parent.
Seating is sampled by Gibbs sweeps, in several chains at once, and the predictive probabilities
are averaged.  The probability of a text is that of its words and an end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.llm.texts import batch, in_fold, range_hashes, row_key, stored, word_chunks
from pulsecity.sources.tables import load

#: Bytes of context in the spelling model.
CONTEXT = 4
DISCOUNT, STRENGTH = 0.6, 1.0
WORD_DISCOUNT, WORD_STRENGTH = 0.7, 100.0
TEXT_DISCOUNT, TEXT_STRENGTH = 0.9, 100.0
CHAINS, BURN_IN, SWEEPS = 4, 3, 5
#: Every task holds the restaurants of contexts with this share of all customers: at most
#: 1 / CONTEXT_SHARE a length.  Those of rarer contexts are dealt out over the tasks.
CONTEXT_SHARE = 2.0**-19
#: Dishes of rare contexts that a task seats at once.
RARE_DISHES = 2**19
#: Words that every task holds; the others are looked up by a join.
COMMON_WORDS = 200_000


def _spelling(words: pa.Array) -> tuple[np.ndarray, list]:
    """Each word's bytes and an end: the word, and per context length the place's key.

    A key packs a one, the context and the next byte.  The first byte follows a zero, and so does
    the end stand as one, as words hold no zero; a word with one is spelled with 255.
    """
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32)[words.offset: words.offset + len(words) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]: offsets[-1]]
    size = np.diff(offsets).astype(np.int64)
    begin = np.cumsum(size + 2) - size - 2
    word = np.repeat(np.arange(len(size)), size + 2)
    offset = np.arange(len(word)) - begin[word]
    symbols = np.zeros(len(word), dtype=np.int64)
    symbols[(offset > 0) & (offset <= size[word])] = np.where(data == 0, 255, data)
    at = np.flatnonzero(offset > 0)
    context, levels = np.zeros(len(at), dtype=np.int64), []
    for k in range(CONTEXT + 1):
        if k:
            context = context + (symbols[np.maximum(at - k, 0)] << (8 * (k - 1)))
        marked = context + (1 << (8 * k))
        levels.append(((marked << 8) | symbols[at], marked, offset[at] >= k))
    return word[at], levels[::-1]


def _tables(customers: np.ndarray, mass: np.ndarray, discount: float,
            rng: np.random.Generator) -> np.ndarray:
    """How many tables each dish's customers open when they are seated anew.

    ``mass`` is what a new table weighs.  Customers come in blocks of a tenth of those seated.
    """
    tables = np.minimum(customers, 1).astype(float)
    seated = tables.copy()
    live = np.flatnonzero(customers > 1)
    while len(live):
        block = np.minimum(np.ceil(seated[live] / 10), customers[live] - seated[live])
        weight = mass[live]
        p = weight / (seated[live] - discount * tables[live] + weight)
        tables[live] += rng.binomial(block.astype(np.int64), p)
        seated[live] += block
        live = live[seated[live] < customers[live]]
    return tables


def _length(context: np.ndarray) -> np.ndarray:
    return sum((context >= (1 << (8 * k))).astype(np.int64) for k in range(1, CONTEXT + 1))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted keys stand among sorted ones, and which of them do."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _shorter(keys: np.ndarray) -> np.ndarray:
    """The same dishes in their parents' restaurants; those without a context stay."""
    context = keys >> 8
    cut = 1 << (8 * np.maximum(_length(context) - 1, 0))
    return (((context & (cut - 1)) + cut) << 8) | (keys & 255)


def _parents(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each dish's place in its parent's restaurant, and whether that is among ``keys``."""
    at, hit = _find(keys, _shorter(keys))
    return at, hit & (keys >> 16 > 0)


def _direct(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Customers that do not come from the restaurant of a longer context among ``keys``."""
    parent, inside = _parents(keys)
    direct = counts.astype(float)
    np.subtract.at(direct, parent[inside], counts[inside])
    return direct


def _chain(keys: np.ndarray, direct: np.ndarray, outer: np.ndarray,
           seed: int | list[int]) -> tuple[np.ndarray, np.ndarray]:
    """One Gibbs chain over restaurants: each dish's mean predictive probability and last tables.

    ``keys`` are sorted, so that longer contexts come later.  ``outer`` is the probability that the
    parent gives a dish where the parent is not among ``keys``.
    """
    rng = np.random.default_rng(seed)
    parent, inside = _parents(keys)
    length = _length(keys >> 8)
    _, room = np.unique(keys >> 8, return_inverse=True)
    levels = [np.flatnonzero(length == k) for k in range(CONTEXT + 1)]
    tables, p = np.ones(len(keys)), np.full(len(keys), 1 / 256)
    mean = np.zeros(len(keys))
    for sweep in range(BURN_IN + SWEEPS):
        customers = direct.copy()
        for at in levels[::-1]:
            base = np.where(inside[at], p[parent[at]], outer[at])
            open_ = np.bincount(room, weights=tables)[room[at]]
            tables[at] = _tables(customers[at], (STRENGTH + DISCOUNT * open_) * base, DISCOUNT, rng)
            up = at[inside[at]]
            np.add.at(customers, parent[up], tables[up])
        all_, open_ = (np.bincount(room, weights=x)[room] for x in (customers, tables))
        for at in levels:
            base = np.where(inside[at], p[parent[at]], outer[at])
            p[at] = (customers[at] - DISCOUNT * tables[at]
                     + (STRENGTH + DISCOUNT * open_[at]) * base) / (STRENGTH + all_[at])
        if sweep >= BURN_IN:
            mean += p / SWEEPS
    return mean, tables


def _sample_common(spark: SparkSession, keys: np.ndarray, direct: np.ndarray) -> np.ndarray:
    """Mean probabilities of the dishes in common contexts, one task for each chain."""
    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for seed in frame["id"]:
                p, _ = _chain(keys, direct, np.full(len(keys), 1 / 256), int(seed))
                yield pd.DataFrame({"key": keys, "p": p})

    return (spark.range(0, CHAINS, numPartitions=CHAINS).mapInPandas(sample, "key bigint, p double")
            .groupBy("key").agg(F.avg("p").alias("p")).toPandas().sort_values("key")["p"].to_numpy())


def _families(counts: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """``(key, n, part)`` of the dishes in rare contexts.

    What ends in a rare context is rare too, so rare restaurants form families that meet the common
    ones only above their shortest context.  A family is small and stays in one part.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("key", pa.int64()), ("n", pa.int64()), ("family", pa.int64())])
        for b in batches:
            key = b["key"].to_numpy()
            context, family = key >> 8, np.zeros(len(key), dtype=np.int64)
            length = _length(context)
            for k in range(CONTEXT, 0, -1):
                end = (context & ((1 << (8 * k)) - 1)) + (1 << (8 * k))
                family = np.where((length >= k) & ~_find(common, end)[1], end, family)
            rare = family > 0
            yield batch(schema, key[rare], b["n"].to_numpy()[rare], family[rare])

    return (counts.select("key", "n").mapInArrow(mark, "key bigint, n bigint, family bigint")
            .select("key", "n", F.pmod(F.xxhash64("family"), F.lit(parts)).alias("part")))


def _sample_rare(families: DataFrame, keys: np.ndarray, p: np.ndarray, chains: int) -> DataFrame:
    """``(key, n, p, tables, top)`` of dishes in rare contexts, given those in common ones.

    ``top`` is the dish in the common restaurant that the tables count for, or null.
    """
    def sample(part: pa.Table) -> pa.Table:
        part = part.sort_by("key")
        own, n = part["key"].to_numpy(), part["n"].to_numpy()
        above = _shorter(own)
        at, top = _find(keys, above)
        outer, direct = np.where(top, p[at], 1 / 256), _direct(own, n)
        runs = [_chain(own, direct, outer, [seed, int(own[0])]) for seed in range(chains)]
        return pa.table({"key": own, "n": n, "p": sum(mean for mean, _ in runs) / chains,
                         "tables": runs[0][1], "top": pa.array(above, mask=~top)})

    return families.groupBy("part").applyInArrow(
        sample, "key bigint, n bigint, p double, tables double, top bigint")


def _learn_spelling(vocabulary: DataFrame) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """The spelling of the words learnt from, each word counted once.

    Gives the dishes in common contexts with their probabilities, and a table of those in rare ones.
    """
    spark = vocabulary.sparkSession

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("key", pa.int64()), ("n", pa.int64())])
        for b in batches:
            _, levels = _spelling(b["word"])
            yield batch(schema, *np.unique(np.concatenate([g[e] for g, _, e in levels]),
                                           return_counts=True))

    counts = (vocabulary.where("n > 0").select("word").mapInArrow(places, "key bigint, n bigint")
              .groupBy("key").agg(F.sum("n").alias("n"))
              .withColumn("context", F.shiftright("key", 8)))
    counts = stored(counts, "spelling")
    total = counts.where("context = 1").agg(F.sum("n")).first()[0] or 0
    rooms = (counts.groupBy("context").agg(F.sum("n").alias("all"))
             .where(F.col("all") >= CONTEXT_SHARE * total).select("context"))
    kept = counts.join(rooms, "context", "left_semi").select("key", "n").toPandas()
    kept = kept.sort_values("key")
    keys, n = kept["key"].to_numpy(), kept["n"].to_numpy()
    rare = counts.count() - len(keys)
    if not rare:
        p = _sample_common(spark, keys, _direct(keys, n)) if len(keys) else np.zeros(0)
        return keys, p, spark.createDataFrame([], "key bigint, p double")
    # Customers of rare contexts first count one by one in the common ones, then by their tables.
    families = _families(counts, np.unique(keys >> 8), -(-rare // RARE_DISHES))
    direct = _direct(keys, n)
    p = _sample_common(spark, keys, direct)
    opened = (_sample_rare(families, keys, p, 1).where("top is not null").groupBy("top")
              .agg(F.sum(F.col("tables") - F.col("n")).alias("more")).toPandas())
    direct[np.searchsorted(keys, opened["top"].to_numpy())] += opened["more"].to_numpy()
    p = _sample_common(spark, keys, direct)
    return keys, p, stored(_sample_rare(families, keys, p, CHAINS).select("key", "p"), "rare")


def _spell(vocabulary: DataFrame) -> DataFrame:
    """``(word, n, texts, spelled)`` by hash: each learnt word with the logarithm of its spelling."""
    keys, p, rare = _learn_spelling(vocabulary)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What common contexts give, and the dishes in rare ones."""
        for b in batches:
            word, levels = _spelling(b["word"])
            dish = levels[-1][0]
            for longer, _, exists in levels[-2::-1]:
                dish = np.where(exists, longer, dish)
            learnt = b["n"].to_numpy()[word] > 0
            word, dish = word[learnt], dish[learnt]
            at, hit = _find(keys, dish)
            log = np.bincount(word[hit], weights=np.log(p[at[hit]]), minlength=b.num_rows)
            cut = np.append(0, np.cumsum(np.bincount(word[~hit], minlength=b.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_hashes(b["word"]).view(np.int64)), b["n"], b["texts"], pa.array(log),
                 pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(dish[~hit]))],
                names=["word", "n", "texts", "spelled", "rare"])

    words = stored(vocabulary.mapInArrow(
        spell, "word bigint, n bigint, texts bigint, spelled double, rare array<bigint>"), "spelled")
    others = (words.select("word", F.explode("rare").alias("key")).join(rare, "key")
              .select("word", F.lit(0).alias("n"), F.lit(0).alias("texts"), F.log("p").alias("spelled")))
    return (words.drop("rare").unionByName(others).groupBy("word")
            .agg(*[F.sum(c).alias(c) for c in ("n", "texts", "spelled")]))


def _vocabulary(rows: DataFrame) -> DataFrame:
    """Every different word of all rows: its tokens and its texts among those to learn from."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("word", pa.binary()), ("n", pa.int64()), ("texts", pa.int64())])
        for b in batches:
            learn = b["learn"].to_numpy(zero_copy_only=False).astype(np.int64)
            yield batch(schema, pa.array([b""], pa.binary()), [int(learn.sum())], [int(learn.sum())])
            for words in word_chunks(b["text"], lower=True):
                _, one, which = np.unique(words.hash, return_index=True, return_inverse=True)
                weight = learn[words.first: words.last]
                pairs = np.unique(words.rows() * len(one) + which) if len(one) else which
                yield batch(schema, words.take(one), *(
                    np.bincount(w, weights=weight[r], minlength=len(one)).astype(np.int64)
                    for w, r in ((which, words.rows()),
                                 (pairs % max(len(one), 1), pairs // max(len(one), 1)))))

    return (rows.mapInArrow(count, "word binary, n bigint, texts bigint").groupBy("word")
            .agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")))


def _hashes(words: pa.Array) -> np.ndarray:
    """As word_chunks gives them; the end, an empty word, has zero."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32)[words.offset: words.offset + len(words) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]: offsets[-1]].astype(np.uint64)
    offsets = offsets.astype(np.int64) - offsets[0]
    out = range_hashes(data + np.uint64(1), offsets[:-1], offsets[1:])
    return np.where(np.diff(offsets) == 0, np.uint64(0), out)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``(<id>, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    The model learns from the rows where ``learn`` holds.  A-Z are folded; tokens are the words and
    an end for each text, a null being an empty text.  Scores are log10 probabilities of the whole
    text, ``base_score`` by counts of single words plus one; in both, all words not learnt are one
    outcome.  Equal rows have equal scores.
    """
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    vocabulary = stored(_vocabulary(rows), "words")
    n, v, customers = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0),
                                     F.coalesce(F.sum("texts"), F.lit(0))).first()

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tables of each word, averaged over draws, and the probability of its spelling."""
        schema = pa.schema([("word", pa.int64()), ("n", pa.int64()), ("texts", pa.int64()),
                            ("tables", pa.float64()), ("spelled", pa.float64())])
        for b in batches:
            spelled, times = np.exp(b["spelled"].to_numpy()), b["texts"].to_numpy()
            rng = np.random.default_rng(b["word"][0].as_py() % 2**32)
            mass = (WORD_STRENGTH + WORD_DISCOUNT * v) * spelled
            tables = sum(_tables(times, mass, WORD_DISCOUNT, rng) for _ in range(SWEEPS)) / SWEEPS
            yield batch(schema, b["word"], b["n"], times, tables, spelled)

    # In a fixed order, so that the draws do not depend on how rows arrived.
    seated = stored(_spell(vocabulary).sortWithinPartitions("word").mapInArrow(
        seat, "word bigint, n bigint, texts bigint, tables double, spelled double"), "seating")
    tables, spelled = seated.where("n > 0").agg(
        F.coalesce(F.sum("tables"), F.lit(0.0)), F.coalesce(F.sum("spelled"), F.lit(1.0))).first()
    new = WORD_STRENGTH + WORD_DISCOUNT * tables
    # A new dish is a known word by its spelling, or the one outcome that stands for all others.
    dish = F.when(F.col("n") > 0, F.col("spelled") / spelled * v).otherwise(1.0) / (v + 1)
    known = seated.select(
        "word", "n", F.log10((F.col("n") + 1) / F.lit(float(n + v + 1))).alias("base"),
        F.log10((F.col("texts") - WORD_DISCOUNT * F.col("tables") + new * dish)
                / (WORD_STRENGTH + customers)).alias("score"))
    # The least count that no more than COMMON_WORDS words reach, from counts in steps of a tenth.
    step = F.floor(F.log("n") * 10)
    least, so_far = float("inf"), 0
    for at, words in sorted(known.where("n > 0").groupBy(step.alias("at")).count().collect(),
                            reverse=True):
        so_far += words
        if so_far > COMMON_WORDS:
            break
        least = at
    is_common = F.coalesce(step >= least, F.lit(False))
    common = known.where(is_common).toPandas().assign(
        word=lambda t: t["word"].to_numpy().view(np.uint64)).sort_values("word")
    keys, base = common["word"].to_numpy(), common["base"].to_numpy()
    seen, chance = np.ones(len(keys)), 10 ** common["score"].to_numpy()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per row, sums over common words, and the other words with their counts."""
        for b in batches:
            for words in word_chunks(b["text"], lower=True):
                size = words.last - words.first
                ends = words.bounds[1:]
                hashes = np.insert(words.hash, ends, np.uint64(0))
                row = np.insert(words.rows(), ends, np.arange(size))
                begin = words.bounds[:-1] + np.arange(size)
                by = np.lexsort((hashes, row))  # keeps the order of equal words
                new = np.ones(len(by), dtype=bool)
                new[1:] = (row[by][1:] != row[by][:-1]) | (hashes[by][1:] != hashes[by][:-1])
                head = np.flatnonzero(new)
                before = np.empty(len(by))  # times that the text has had this word
                before[by] = np.arange(len(by)) - np.repeat(head, np.diff(np.append(head, len(by))))
                first = before == 0
                had = np.arange(len(row)) - begin[row]
                tables = np.cumsum(first) - first
                mass = TEXT_STRENGTH + TEXT_DISCOUNT * (tables - tables[begin][row])
                at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                hit = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
                # A first rare word's own part is added by the join; later ones stand on the text.
                p = np.where(hit, chance[at], first) if len(keys) else first.astype(float)
                score = np.log10((np.maximum(before - TEXT_DISCOUNT, 0) + mass * p)
                                 / (TEXT_STRENGTH + had))
                sums = [np.bincount(row, weights=x, minlength=size) for x in (
                    *(np.where(hit, v[at], 0) if len(keys) else 0 * had for v in (seen, base)), score)]
                times = np.diff(np.append(head, len(by)))
                other = ~hit[by[head]]
                one, times = by[head][other], times[other]
                cut = pa.array(np.append(0, np.cumsum(np.bincount(row[one], minlength=size))),
                               pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [b["row"].slice(words.first, size), pa.array(np.diff(words.bounds) + 1),
                     *map(pa.array, sums),
                     pa.ListArray.from_arrays(cut, pa.array(hashes[one].view(np.int64))),
                     pa.ListArray.from_arrays(cut, pa.array(times))],
                    names=["row", "n_tokens", "n_known", "base", "score", "others", "times"])

    found = stored(rows.select("row", "text").mapInArrow(
        look_up, "row bigint, n_tokens bigint, n_known double, base double, score double, "
                 "others array<bigint>, times array<bigint>"), "lookup")
    rare = (found.select("row", F.inline(F.arrays_zip("others", "times")))
            .join(known.where(~is_common).withColumnRenamed("word", "others"), "others")
            .select("row", F.lit(0).alias("copies"), F.lit(0).alias("n_tokens"),
                    F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("n_known"),
                    (F.col("base") * F.col("times")).alias("base"), "score"))
    sums = (found.drop("others", "times").withColumn("copies", F.lit(1)).unionByName(rare).groupBy("row")
            .agg(*[F.sum(c).alias(c) for c in ("copies", "n_tokens", "n_known", "base", "score")]))
    whole = [(F.col(c) / F.col("copies")).cast("bigint").alias(c) for c in ("n_tokens", "n_known")]
    return (docs.select(F.col(id_col), row_key(id_col, text_col).alias("_row"))
            .join(sums.withColumnRenamed("row", "_row"), "_row")
            .select(id_col, *whole, F.lit(n).cast("bigint").alias("train_tokens"),
                    (F.col("base") / F.col("copies")).alias("base_score"),
                    (F.col("score") / F.col("copies")).alias("score")))


def run_score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of those that are not held out."""
    held_out = in_fold("doc_id", 7, 2)
    out = score_texts(load(spark, data_dir, "documents"), ~held_out)
    return out.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                      "base_score", "score")
