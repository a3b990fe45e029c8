"""Incremental loads on plain Parquet tables: high-water marks, appends and partition merges.

Partition merges are single-writer: the merged partitions are first written to a staging
folder (the target is one of their inputs), then copied over the target.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.operators.dedup import latest_batch
from pulsecity.sources.tables import write_table


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the files
        return df
    except AnalysisException:
        return None


def high_water_mark(target: DataFrame | None, col: str) -> Column:
    """Scalar column with the target's greatest ``col`` (NULL for an empty or missing target)."""
    if target is None:
        return F.lit(None)
    return target.agg(F.max(col)).scalar()


def since_watermark(src: DataFrame, target: DataFrame | None, col: str, target_col: str | None = None,
                    inclusive: bool = False) -> DataFrame:
    """Rows of ``src`` past the target's high-water mark; everything when there is no mark."""
    if target is None:
        return src
    mark = high_water_mark(target, target_col or col)
    past = F.col(col) >= mark if inclusive else F.col(col) > mark
    return src.filter(F.coalesce(past, F.lit(True)))


def only_new(df: DataFrame, done: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is not yet in ``done`` (a missing table means all are new)."""
    if done is None:
        return df
    return df.join(done.select(*keys).distinct(), list(keys), "left_anti")


def append_new(spark: SparkSession, delta: DataFrame, target_path: str, keys: Sequence[str],
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Append rows whose key is not stored yet; returns the stored table."""
    target = read_or_none(spark, target_path, delta.schema)
    fresh = only_new(delta, target, keys)
    write_table(fresh, target_path, partition_by=partition_by, mode="append")
    return spark.read.schema(delta.schema).parquet(target_path).select(*delta.columns)


def mark_done(spark: SparkSession, stage_path: str) -> None:
    """Record that the partitions staged at ``stage_path`` were copied over their target.

    The marker lives in ``_done`` under the stage, which Parquet readers skip.
    """
    spark.range(1).write.mode("overwrite").parquet(f"{stage_path}/_done")


def is_done(spark: SparkSession, stage_path: str) -> bool:
    return read_or_none(spark, f"{stage_path}/_done") is not None


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def merge_partitions(spark: SparkSession, fresh: DataFrame, target_path: str, keys: Sequence[str],
                     version: str, partition_by: Sequence[str], stage_path: str) -> DataFrame:
    """Merge a batch into a partitioned table, rewriting only the partitions it touches.

    Per key, every row of the greatest ``version`` is kept (old and new rows compete).
    Keys must determine the partition values, so a key's versions meet in one partition.
    The merged partitions are first committed to ``stage_path`` and then copied over
    the target; if ``stage_path`` already holds a committed result (a retried batch),
    that result is reused, so replaying a batch after a failure gives the same table.  A
    stage whose copy finished is merged anew from the current table instead.
    Returns the merged rows of the touched partitions.
    """
    parts = list(partition_by)
    staged = read_or_none(spark, stage_path, fresh.schema)
    if staged is not None and is_done(spark, stage_path):
        # The copy of this stage finished before: the table is consistent, merge anew.
        stage_path, staged = f"{stage_path}-{uuid.uuid4().hex}", None
    if staged is None:
        stored = read_or_none(spark, target_path, fresh.schema)
        both = fresh
        if stored is not None:
            touched = fresh.select(*parts).distinct()
            both = stored.select(*fresh.columns).join(touched, parts, "left_semi").unionByName(fresh)
        merged = latest_batch(both, keys, [version])
        write_table(merged, stage_path, partition_by=parts)
        staged = spark.read.schema(fresh.schema).parquet(stage_path)
    staged = staged.select(*fresh.columns)
    overwrite_partitions(staged, target_path, parts)
    mark_done(spark, stage_path)
    return staged
