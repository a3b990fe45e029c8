"""Mine phrases whose words stand together more often than chance.

Every prefix keys a stripe: the words that follow it, with their counts.  The empty prefix counts
single words.  Tasks build stripes from their texts, and stripes of one prefix are merged word by
word.  The merged stripes hold all that scoring needs: how often a phrase and its parts occur, and
how often its commonest extension does.

A first pass counts hashes of words and word pairs, a second one those of three words in a row whose
pairs are frequent.  What is below the least count cannot be part of a phrase, so no stripe is built
for it; a bitmap of fixed size tells it apart.  What the bitmap lets through by chance is counted
exactly like the others.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsecity.llm.texts import mix, stored, word_chunks
from pulsecity.sources.tables import load

#: Bits of the map of frequent words, pairs and triples, and of the parts it is built in.
MAP_BITS, PART_BITS = 26, 20
#: Buckets that stripes are merged in, and slices that the stripe of one prefix is cut into.
BUCKETS, SLICES = 1024, 16
#: Hashes a task holds before it counts them, and phrases before it hands out its stripes.
_HELD, _PHRASES = 4_000_000, 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Line ends and these marks part pieces of text; spaces and tabs part words in a piece.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN = PIECE_ENDS.copy()
BETWEEN[[0x20, 0x09]] = True


def _followed(words) -> np.ndarray:
    """Whether the next word stands in the same text and piece."""
    piece = np.cumsum(PIECE_ENDS[words.data])[words.start]
    same = (piece[1:] == piece[:-1]) & (np.diff(words.rows()) == 0)
    return np.append(same, np.zeros(min(len(piece), 1), dtype=bool))


def _keys(words, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every word and of the pair it begins, different for each group."""
    word = mix(words.hash ^ seeds[words.first: words.last][words.rows()])
    return word, mix(word * _STEP + np.append(words.hash[1:], words.hash[:1]))


def _triples(words, pair: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where three words in a row are linked, and their keys."""
    at = np.flatnonzero(linked[:-1] & linked[1:])
    return at, mix(pair[at] * _STEP + words.hash[at + 2])


def _seeds(b: pa.RecordBatch) -> np.ndarray:
    return b["seed"].to_numpy().view(np.uint64)


def _frequent(texts: DataFrame, least: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Keys of the words and pairs that occur at least ``least`` times in their group.

    With a bitmap of frequent ``pairs``, keys of the triples that they form instead.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

        for b in batches:
            for words in word_chunks(b["text"], lower=True, between=BETWEEN):
                word, pair = _keys(words, _seeds(b))
                linked = _followed(words)
                if pairs is None:
                    keys = [word, pair[linked]]
                else:
                    keys = [_triples(words, pair, linked & _has(pairs, pair))[1]]
                held += keys
                size += sum(map(len, keys))
                if size > _HELD:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    # Counted in the tasks already, so Spark's own partial counts would only cost time.
    return (texts.select("text", "seed").mapInArrow(count, "key bigint, n bigint").repartition("key")
            .groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("key"))


def _bitmap(keys: DataFrame) -> np.ndarray:
    """One bit for each key's hash; the driver gets parts of fixed size."""
    size = 1 << PART_BITS

    def part(table: pa.Table) -> pa.Table:
        bits = np.zeros(size, dtype=bool)
        bits[table["key"].to_numpy() & (size - 1)] = True
        return pa.table({"part": table["part"][:1], "bits": [zlib.compress(np.packbits(bits).tobytes(), 1)]})

    place = F.shiftright("key", PART_BITS).bitwiseAND((1 << MAP_BITS - PART_BITS) - 1)
    out = np.zeros(1 << MAP_BITS - 3, dtype=np.uint8)
    parts = keys.withColumn("part", place).groupBy("part").applyInArrow(part, "part bigint, bits binary")
    for row in parts.collect():
        begin = row["part"] * (size // 8)
        out[begin: begin + size // 8] = np.frombuffer(zlib.decompress(row["bits"]), dtype=np.uint8)
    return out


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = (keys & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
    return bitmap[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1


def _frequent_bits(texts: DataFrame, least: int, longest: int) -> np.ndarray:
    """The bitmap of all words, pairs and, if phrases are that long, triples that are frequent."""
    bits = _bitmap(_frequent(texts, least))
    return bits | _bitmap(_frequent(texts, least, bits)) if longest > 2 else bits


_PACKED = "bucket int, stripes binary"
_STRIPE = "group string, prefix string, next array<string>, n array<bigint>"


def _bucket(group: str, prefix: str, word: str | None) -> int:
    """Where a prefix is merged; its stripe is cut into slices by the next word, as it may be wide."""
    return (zlib.crc32(f"{group} {prefix}".encode()) + zlib.crc32((word or "").encode()) % SLICES) % BUCKETS


def _packed(entries: list[tuple], n: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket with its parts of stripes, prefix by prefix, compressed."""
    bucket = np.fromiter((_bucket(*e) for e in entries), np.int64, len(entries))
    order = np.lexsort((np.fromiter((zlib.crc32(e[1].encode()) for e in entries), np.int64, len(entries)), bucket))
    found, first = np.unique(bucket[order], return_index=True)
    columns = [pa.array([e[i] for e in entries], pa.string()).take(pa.array(order)) for i in range(3)]
    table = pa.RecordBatch.from_arrays([*columns, pa.array(n[order])], names=["group", "prefix", "next", "n"])
    stripes = []
    for begin, end in zip(first, np.append(first[1:], len(order))):
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(table.slice(begin, end - begin))
        stripes.append(out.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(stripes, pa.binary())],
                                      names=["bucket", "stripes"])


def _stripes(texts: DataFrame, bitmap: np.ndarray, longest: int) -> DataFrame:
    """Stripes of each task's texts.  The empty prefix counts all words of a group under null."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place: dict[int, int] = {}  # of each phrase in the next two
        entries: list[tuple[str, str, str]] = []
        times = np.zeros(0, dtype=np.int64)
        total = Counter()

        for b in batches:
            groups = b["group"].to_pylist()
            for words in word_chunks(b["text"], lower=True, between=BETWEEN):
                if not len(words.hash):
                    continue
                for group, n in zip(groups[words.first: words.last], np.diff(words.bounds).tolist()):
                    total[group] += n
                key, pair = _keys(words, _seeds(b))
                row = words.rows() + words.first
                linked = _followed(words) & _has(bitmap, pair)
                three, triple = _triples(words, pair, linked)
                chained = np.zeros(len(linked), dtype=bool)
                chained[three[_has(bitmap, triple)]] = True
                at = np.flatnonzero(_has(bitmap, key))
                for size in range(1, longest + 1):
                    if size > 1:  # begin with the phrases one word shorter that go on
                        at = at[linked[at] if size == 2 else chained[at + size - 3]]
                        key[at] = mix(key[at] * _STEP + words.hash[at + size - 1])
                    if not len(at):
                        break
                    found, one, n = np.unique(key[at], return_index=True, return_counts=True)
                    found = found.tolist()
                    new = [i for i, x in enumerate(found) if x not in place]
                    if new:
                        begin = at[one[new]]
                        text = words.take((begin[:, None] + np.arange(size)).reshape(-1)).cast(pa.string()).to_pylist()
                        place.update(zip((found[i] for i in new), range(len(entries), len(entries) + len(new))))
                        entries += [(groups[r], " ".join(text[j: j + size - 1]), text[j + size - 1])
                                    for j, r in zip(range(0, len(text), size), row[begin].tolist())]
                        times = np.append(times, np.zeros(len(new), dtype=np.int64))
                    times[np.fromiter(map(place.__getitem__, found), np.int64, len(found))] += n
                if len(entries) > _PHRASES:
                    yield _packed(entries, times)
                    place, entries, times = {}, [], times[:0]
        entries += [(group, "", None) for group in total]
        if entries:
            yield _packed(entries, np.append(times, np.array(list(total.values()), dtype=np.int64)))

    return texts.mapInArrow(build, _PACKED)


def _merged(packed: DataFrame, least: int) -> DataFrame:
    """Add up the stripes of each prefix word by word; words below the least count are left out."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b["bucket"].to_pylist(), b["stripes"]))
        for _, parts in groupby(rows, key=lambda r: r[0]):
            stripes: dict[tuple, dict] = defaultdict(lambda: defaultdict(int))
            for _, part in parts:
                table = pa.ipc.open_stream(part.as_buffer()).read_all()
                for group, prefix, word, n in zip(*(c.to_pylist() for c in table.columns)):
                    stripes[group, prefix][word] += n
            kept = [(*key, [(w, n) for w, n in stripe.items() if n >= least or w is None])
                    for key, stripe in stripes.items()]
            kept = [(g, p, [w for w, _ in s], [n for _, n in s]) for g, p, s in kept if s]
            if kept:
                kinds = [pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*kept), kinds)],
                                                 names=["group", "prefix", "next", "n"])

    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge, _STRIPE)


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """``floor(1000 * a * n / (left * right))`` in whole numbers of up to 38 digits."""
    wide = lambda c: c.cast("decimal(18,0)")
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a.cast("decimal(15,0)") * wide(n),
                           wide(left) * wide(right))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text_col: str = "text",
                 group_col: str = "lang", no_group: str = "und") -> DataFrame:
    """Each group's ``top`` phrases: ``(group, rank, phrase, a, l, r, n, score)``, best first.

    Phrases have 2 to ``longest`` words and occur ``a >= least`` times.  A phrase cut in two parts
    that occur ``l`` and ``r`` times among ``n`` words scores ``floor(1000 * a * n / (l * r))``; its
    worst cut counts, the earliest of equals.  A phrase that never stands outside a longer one is
    left out.  Equal scores rank by falling ``a``, then by the phrase's bytes.  A null or blank text
    has no phrases, a null group is ``no_group``, and repeated rows count like any others.
    """
    group = F.coalesce(F.col(group_col).cast("string"), F.lit(no_group))
    texts = docs.select(F.col(text_col).alias("text"), group.alias("group")).withColumn("seed", F.xxhash64("group"))
    bitmap = _frequent_bits(texts, least, longest)
    stripes = stored(_merged(_stripes(texts, bitmap, longest), least), "phrase_stripes")

    counts = (stripes.select("group", "prefix", F.explode(F.arrays_zip("next", "n")).alias("x"))
              .select("group", "prefix", F.col("x.next").alias("next"), F.col("x.n").alias("a")))
    totals = counts.filter(F.col("next").isNull()).select("group", F.col("a").alias("n"))
    words = F.split("phrase", " ")
    counts = counts.filter(F.col("next").isNotNull()).select(
        "group", "prefix", F.when(F.col("prefix") == "", F.col("next"))
        .otherwise(F.concat_ws(" ", "prefix", "next")).alias("phrase"), "a").withColumn("size", F.size(words))

    # A phrase's commonest extension: to the right in its own stripe, to the left in those of longer prefixes.
    rest = F.substring("phrase", F.length(F.substring_index("phrase", " ", 1)) + 2, F.length("phrase"))
    inner = counts.filter(F.col("size") > 2)
    longer = (inner.select("group", F.explode(F.array("prefix", rest)).alias("phrase"), "a")
              .groupBy("group", "phrase").agg(F.max("a").alias("longer")))
    candidates = (counts.filter(F.col("size") > 1).join(longer, ["group", "phrase"], "left")
                  .filter(F.col("longer").isNull() | (F.col("longer") < F.col("a"))))

    part = lambda begin, size: F.array_join(F.slice(words, begin, size), " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right")))
    count_of = lambda side, name: counts.select("group", F.col("phrase").alias(side), F.col("a").alias(name))
    scored = (candidates.select("group", "phrase", "a", F.explode(cuts).alias("cut"))
              .select("group", "phrase", "a", "cut.*")
              .join(count_of("left", "l"), ["group", "left"]).join(count_of("right", "r"), ["group", "right"])
              .join(totals, "group")
              .withColumn("score", _score(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
              .groupBy("group", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst"))
              .select("group", "phrase", "a", "worst.l", "worst.r", "n", "worst.score"))
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("group", "rank", "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of every language."""
    found = collocations(load(spark, data_dir, "documents")).withColumn("rank", F.col("rank").cast("long"))
    return found.withColumnRenamed("group", "lang")
