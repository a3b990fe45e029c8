"""Staged text files: CSV under date folders, and CSV whose name carries the load time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pulsecity.functions.timecols import file_load_time

# Edge spaces, quotes and line breaks come back as they were written.
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_date_partitions(df: DataFrame, path: str, parts: Sequence[str]) -> None:
    """Write CSV with a header under ``part=value`` folders.

    Dynamic partition overwrite replaces only the folders present in ``df``; rows whose
    partition value is NULL go to Spark's default-partition folder.  Rows of one folder are
    brought together first, so the number of files follows the data and not the number of tasks.
    """
    (df.hint("rebalance", *[F.col(c) for c in parts]).sortWithinPartitions(*parts).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**_CSV)
     .partitionBy(*parts).csv(path))


def read_date_partitions(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read folders written by :func:`write_date_partitions` with ``like``'s schema."""
    return (spark.read.schema(like.schema).options(**_CSV, multiLine=True).csv(path)
            .select(*like.columns))


def read_staged_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """All-text staged CSV files plus ``file_name`` and ``loaded_at`` (from the file-name prefix).

    Quoted fields may span lines.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = (spark.read.schema(schema).options(**_CSV, multiLine=True).csv(path))
    return (df.withColumn("file_name", F.col("_metadata.file_name"))
            .withColumn("loaded_at", file_load_time(F.col("_metadata.file_name"))))
