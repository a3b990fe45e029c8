"""Group near-duplicate documents by b-bit MinHash.

Of each hash function's minimum over a document's word shingles only two bits are kept, packed into
a short signature.  Bands of whole minima bring up candidates; comparing the packed bits estimates
their similarity, corrected for chance agreement; the full shingle sets then confirm each link.
Equal sets are one node, and a bucket's documents are compared with its centre first.  Only those of
a cluster that this leaves apart are compared with the rest, in blocks that look up full sets in an
index, so a large group of copies never forms all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.llm.texts import Words, batch, mix, range_hashes, stored, word_chunks
from pulsecity.sources.tables import load

WORDS, SIMILARITY = 5, 0.8
MINIMA, BAND = 128, 5
#: Standard errors by which an estimate may fall short before a candidate is dropped.
SLACK = 3.5
#: Estimated similarity to a centre from which on a document is in its cluster.
CLUSTER = 0.5
#: Documents of a cluster that share an index.
BLOCK = 2000
_SEEDS = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64)).reshape(2, -1)


def _sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingles as sorted hashes; a shorter text is one shingle."""
    n, values = len(words.hash), words.hash | np.uint64(1)
    at = np.arange(max(n - width + 1, 0))
    grams = range_hashes(values, at, at + width)
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if 0 < b - a < width:
            yield range_hashes(values[a:b], np.array([0]), np.array([b - a]))
        else:
            yield np.unique(grams[a: max(b - width + 1, a)])


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(MINIMA, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at: at + 4096, None]
        least = np.minimum(least, ((part ^ _SEEDS[0]) * (_SEEDS[1] | np.uint64(1))).min(0))
    return least


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    bands = MINIMA // BAND
    starts = np.arange(bands) * BAND
    for b in batches:
        for words in word_chunks(b["text"], lower=True):
            size, same, keys, bits = [], [], [], []
            for shingles in _sets(words, width):
                size.append(len(shingles))
                least = _minima(shingles)
                same.append(mix(shingles).sum(dtype=np.uint64))  # one value for equal sets
                keys.append(range_hashes(least | np.uint64(1), starts, starts + BAND)
                            + starts.astype(np.uint64))
                low = (mix(least) & np.uint64(3)).astype(np.uint8).reshape(-1, 4)
                packed = low[:, 0] | low[:, 1] << 2 | low[:, 2] << 4 | low[:, 3] << 6
                bits.append(packed.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].slice(words.first, words.last - words.first), pa.array(size, pa.int64()),
                 pa.array(np.array(same, dtype=np.uint64).view(np.int64)),
                 *(pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(x).view(np.int64)), k)
                   .cast(pa.list_(pa.int64())) for x, k in ((keys, bands), (bits, MINIMA // 32)))],
                names=["doc_id", "n_shingles", "same", "bands", "bits"])


def _estimate(a: str, b: str) -> Column:
    """Similarity from the share of equal two-bit fields, a quarter of which agree by chance."""
    def unequal(i: int) -> Column:
        x = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1))
                           .bitwiseAND(F.lit(0x5555555555555555)))

    return 1 - sum(unequal(i) for i in range(MINIMA // 32)) / (0.75 * MINIMA)


def _confirm(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    per_cent = round(100 * similarity)
    for b in batches:
        kept = []
        for x, y in zip(b["set_a"], b["set_b"]):
            x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
            small, large = (x, y) if len(x) < len(y) else (y, x)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            both = int((large[at] == small).sum())
            kept.append(100 * both >= per_cent * (len(x) + len(y) - both))
        yield b.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _compare(table: pa.Table, similarity: float) -> pa.Table:
    """Links between a block's documents and those asked about, one for each other group."""
    per_cent = round(100 * similarity)
    table = table.combine_chunks()
    asks = table["asks"].to_numpy()
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["shingles"]]
    size = np.array([len(x) for x in sets])
    members = np.flatnonzero(~asks)
    out: list[tuple[int, int]] = []
    if len(members) and asks.any():
        every = np.concatenate([sets[i] for i in members])
        owner = np.repeat(np.arange(len(members)), size[members])
        by = np.argsort(every, kind="stable")
        every, owner = every[by], owner[by]
        for i in np.flatnonzero(asks):
            begin, end = (np.searchsorted(every, sets[i], side) for side in ("left", "right"))
            n = end - begin
            at = np.arange(n.sum()) + np.repeat(begin - (np.cumsum(n) - n), n)
            both = np.bincount(owner[at], minlength=len(members))
            like = members[100 * both >= per_cent * (size[i] + size[members] - both)]
            like = like[labels[like] != labels[i]]
            _, one = np.unique(labels[like], return_index=True)
            out += [(ids[i], ids[j]) for j in like[one]]
    return pa.table({"a": pa.array([x for x, _ in out], pa.int64()),
                     "b": pa.array([y for _, y in out], pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """``(id, label)`` for every id in links ``(a, b)``: the smallest id that it can reach."""
    edges = stored(links.union(links.select("b", "a")).distinct(), "edges")
    label = stored(edges.groupBy(F.col("a").alias("id")).agg(
        F.least("id", F.min("b")).alias("label")), "labels")
    while True:
        near = (edges.join(label, edges["b"] == label["id"]).groupBy("a")
                .agg(F.min("label").alias("near")))
        own = label.join(near, label["id"] == near["a"]).select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("new"))
        far = label.select(F.col("id").alias("new"), F.col("label").alias("far"))
        moved = stored(own.join(far, "new").select(
            "id", F.least("new", "far").alias("label"), "old"), "labels")
        label = moved.select("id", "label")
        if moved.where("label < old").isEmpty():
            return label


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``(<id>, n_shingles, component_id, kept)`` for every row.

    A-Z are folded.  Ids are whole numbers; rows that share one are one document, rows without one
    and texts without words are linked with nothing.  ``component_id`` is the smallest id reached by
    links, ``kept`` whether that is the document itself.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(rows.mapInArrow(
        lambda b: _signatures(b, words), "doc_id bigint, n_shingles bigint, same bigint, "
                                         "bands array<bigint>, bits array<bigint>"), "signatures")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    groups = full.groupBy("same", "n_shingles").agg(F.min("doc_id").alias("head"))
    heads = full.join(groups, ["same", "n_shingles"]).where("doc_id = head")
    inside = heads.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    crowd = inside.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    crowded = stored(inside.join(crowd, "band"), "crowded")
    # The document that shares most buckets with others is the most like a group's origin.
    pull = crowded.groupBy("id").agg(F.sum("n").alias("pull"))
    centre = (crowded.join(pull, "id").groupBy("band")
              .agg(F.max_by("id", F.struct("pull", -F.col("id"))).alias("centre")))
    bits = stored(heads.join(pull, heads["doc_id"] == pull["id"], "left_semi")
                  .select(F.col("doc_id").alias("id"), "bits").dropDuplicates(["id"]), "bits")
    # The list of candidates grows with the input, so it is never broadcast.
    sets = stored(_full_sets(rows.join(bits.hint("merge"), rows["doc_id"] == bits["id"], "left_semi"),
                             words), "sets")
    least = similarity - SLACK * ((0.25 + 0.75 * similarity) * 0.75 * (1 - similarity)
                                  / MINIMA) ** 0.5 / 0.75

    def links(pairs: DataFrame) -> DataFrame:
        a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
        return stored(pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b").mapInArrow(
            lambda batches: _confirm(batches, similarity), "a bigint, b bigint"), "links")

    bits_a, bits_b = (bits.select(F.col("id").alias(x), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    stars = stored(
        crowded.join(centre, "band").where("id <> centre")
        .select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
        .join(bits_a, "a").join(bits_b, "b")
        .select("a", "b", _estimate("bits_a", "bits_b").alias("like")), "stars")
    found = links(stars.where(F.col("like") >= least))
    found = found.union(_strays(stars, components(found), sets, similarity))
    label = components(found)
    whole = (full.select("doc_id", "same", "n_shingles").join(groups, ["same", "n_shingles"])
             .join(label.withColumnRenamed("id", "head"), "head", "left")
             .groupBy("doc_id").agg(F.min(F.coalesce("label", "head")).alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(whole, "doc_id", "left").select(
        F.col("doc_id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _strays(stars: DataFrame, label: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links that the centres missed: compare whoever is not in a cluster's largest group."""
    near = components(stars.where(F.col("like") >= CLUSTER).select("a", "b"))
    near = stored(near.withColumnRenamed("label", "cluster").join(label, "id", "left")
                  .select("id", "cluster", F.coalesce("label", "id").alias("label")), "clusters")
    main = (near.groupBy("cluster", "label").agg(F.count("*").alias("n")).groupBy("cluster")
            .agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("n").alias("size"),
                 F.count("*").alias("groups")).where("groups > 1"))
    mixed = near.join(main, "cluster").withColumn(
        "blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    members = mixed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    asking = mixed.where("label <> main").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = (members.withColumn("asks", F.lit(False)).union(asking.withColumn("asks", F.lit(True)))
            .join(sets, "id").select("cluster", "block", "id", "label", "asks", "shingles"))
    return stored(rows.groupBy("cluster", "block").applyInArrow(
        lambda table: _compare(table, similarity), "a bigint, b bigint"), "links")


def _full_sets(rows: DataFrame, words: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("shingles", pa.binary())])
        for b in batches:
            for chunk in word_chunks(b["text"], lower=True):
                yield batch(schema, b["doc_id"].slice(chunk.first, chunk.last - chunk.first),
                            [s.tobytes() for s in _sets(chunk, words)])

    return rows.select("doc_id", "text").mapInArrow(collect, "id bigint, shingles binary")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group under three-word shingles and a similarity of 0.85."""
    return near_duplicates(load(spark, data_dir, "documents"), words=3, similarity=0.85)
