"""Read the landed Parquet tables and write derived tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_list(spark: SparkSession, data_dir: str, table: str, name: str) -> DataFrame:
    """The list ``name`` of a landed table whose struct columns each hold the rows of one list."""
    return load(spark, data_dir, table).filter(F.col(name).isNotNull()).select(f"{name}.*")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = (), mode: str = "overwrite",
                fmt: str = "parquet") -> None:
    """Write a table, optionally partitioned by value and clustered within files.

    Rows of one partition value are brought together before the write, and adaptive execution
    splits large values and merges small ones, so the number of files follows the data and
    not the number of tasks.
    Clustering is a sort inside each task (no extra shuffle); it gives the Parquet
    min/max statistics that let later filters skip row groups.  With dynamic
    partition overwrite, ``overwrite`` replaces only the partitions present in ``df``.
    """
    out = df.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else df
    out = out.sortWithinPartitions(*partition_by, *sort_by) if (partition_by or sort_by) else out
    w = out.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def read_back(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a written table with the schema and column order of ``like``.

    Passing the schema keeps partition columns typed as written (a device code
    such as ``0480000017`` stays text instead of being inferred as a number).
    """
    return spark.read.schema(like.schema).format(fmt).load(path).select(*like.columns)
