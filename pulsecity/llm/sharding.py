"""Deal rows into shards of equal size that keep linked rows together.

Balanced label propagation: linked rows start in shards by hash and move, round by round, to the
shard that most of their neighbours are in, as far as it has room.  Unlinked rows then fill all
shards to sizes at most one apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsecity.llm.texts import row_key, stored
from pulsecity.sources.tables import load

SHARDS = 8
ROUNDS = 6
#: Share of a shard that linked rows may fill, so that chance never overfills one.
ROOM = 0.97
#: Rows, on average, that are numbered together.
NUMBERED = 50_000


def propagate(keys: DataFrame, links: DataFrame, shards: int, room: float,
              rounds: int = ROUNDS) -> DataFrame:
    """``(key, shard)`` of every linked key.

    ``keys`` has each ``key`` once with its number of ``rows``; ``links`` has pairs ``(a, b)`` of
    keys, and ``room`` is how many rows a shard takes.  A key votes for its own shard too, and ties go
    the same way everywhere, so that neighbours do not change places for ever.
    """
    edges = stored(links.union(links.select("b", "a")).where("a <> b").distinct(), "links")
    linked = edges.select(F.col("a").alias("key")).distinct()
    edges = edges.union(linked.select("key", "key"))
    at = stored(keys.join(linked, "key").withColumn(
        "shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")), "shards")
    for turn in range(rounds):
        votes = (edges.join(at.select(F.col("key").alias("b"), "shard"), "b")
                 .groupBy(F.col("a").alias("key"), "shard").agg(F.count("*").alias("n")))
        best = votes.groupBy("key").agg(
            F.max_by("shard", F.struct("n", F.xxhash64("shard", F.lit(turn)))).alias("wish"))
        draw = F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        wishes = stored(at.join(best, "key").withColumn("draw", draw), "wishes")
        used, coming = [0] * shards, [0] * shards
        for shard, wish, n in wishes.groupBy("shard", "wish").agg(F.sum("rows")).collect():
            used[shard] += n
            coming[wish] += n if wish != shard else 0
        share = F.array(*[F.lit(min(1.0, max(0.0, (room - u) / max(c, 1))))
                          for u, c in zip(used, coming)])
        moves = (F.col("wish") != F.col("shard")) & (F.col("draw") < F.get(share, F.col("wish")))
        at = wishes.select("key", "rows", F.when(moves, F.col("wish"))
                           .otherwise(F.col("shard")).alias("shard"))
    return at.select("key", "shard")


def _numbered(rows: DataFrame, group: str, key: str, n: int) -> DataFrame:
    """Number the rows of each group from 0 in column ``rank``, in parts of bounded size."""
    part = F.pmod(F.xxhash64(key, F.lit("part")), F.lit(n // NUMBERED + 1))
    rows = rows.withColumn("part", part)
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "part").agg(F.count("*").alias("n")).select(
        group, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy(group, "part").orderBy(key)) - 1
    return (rows.withColumn("own", own).join(starts, [group, "part"])
            .withColumn("rank", F.col("own") + F.col("start")).drop("own", "start", "part"))


def balanced_shards(rows: DataFrame, links: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: sizes differ by at most one, slots count from 0.

    Rows that share a key go together as far as there is room; a null key is linked with nothing.
    A group too large for a shard is split.
    """
    n = rows.count()
    keys = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.count("*").alias("rows"))
    at = propagate(keys, links, shards, ROOM * n / shards)
    placed = stored(_numbered(
        rows.join(at.withColumnRenamed("key", key), key, "left")
        .withColumn("shard", F.coalesce("shard", F.lit(-1))), "shard", key, n), "placed")
    size = [n // shards + (s < n % shards) for s in range(shards)]
    has = dict(placed.where("shard >= 0").groupBy("shard").count().collect())
    taken = [min(has.get(s, 0), size[s]) for s in range(shards)]

    def sizes(values: list[int]):
        return F.get(F.array(*[F.lit(v).cast("bigint") for v in values]), F.col("shard"))

    stays = F.coalesce(F.col("rank") < sizes(size), F.lit(False)) & (F.col("shard") >= 0)
    # The free places of all shards, one shard after another, go to the rows without one.
    free = [sum(size[i] - taken[i] for i in range(s)) for s in range(shards + 1)]
    extra = [max(0, has.get(s, 0) - size[s]) for s in range(shards)]
    over = [sum(extra[:s]) for s in range(shards)]
    place = F.when(F.col("shard") < 0, F.col("rank") + sum(extra)).otherwise(
        F.col("rank") - sizes(size) + sizes(over))
    out = placed.withColumn("place", F.when(~stays, place))
    target = F.coalesce(*[F.when(F.col("place") < free[s + 1], F.lit(s)) for s in range(shards)])
    return (out.withColumn("shard", F.when(stays, F.col("shard")).otherwise(target))
            .withColumn("slot", F.when(F.col("place").isNull(), F.col("rank")).otherwise(
                F.col("place") - sizes(free[:-1]) + sizes(taken))).drop("rank", "place"))


def run_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into eight shards, those with equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(load(spark, data_dir, "documents").select(
        "doc_id", row_key("doc_id", "text").alias("row"), F.xxhash64("text").alias("same"),
        F.col("text").isNotNull().alias("given"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "sizes")
    first = rows.where("given").groupBy("same").agg(F.min("row").alias("b"), F.count("*").alias("n"))
    links = rows.where("given").join(first.where("n > 1"), "same").select(F.col("row").alias("a"), "b")
    return balanced_shards(rows, links, "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
