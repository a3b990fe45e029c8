"""Gunfire incidents followed at the paged service that publishes them.

Each batch stores the pages as they were received, then merges their incidents into the stored table.
An incident that the service sends again, on a later page or in a later run, takes its new values but
keeps the time it was first loaded.  Pages that failed every attempt are listed beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pulsecity.functions.text import trim_ws
from pulsecity.operators.dedup import latest_per_key
from pulsecity.operators.merged import merge_batch, read_merged
from pulsecity.plans.registry import plain_decimal
from pulsecity.sources.feed import failed_pages, feed_records
from pulsecity.sources.tables import read_back, write_table
from pulsecity.streaming.sources import run_available

LOADED = "timestamp_insercao"


def _coordinate(text: Column) -> Column:
    """Degrees sent as text, sometimes with more than one minus sign."""
    return plain_decimal(F.regexp_replace(trim_ws(text), "^-+", "-"))


def incidents_from_pages(pages: DataFrame, landed: StructType, loaded: Column) -> DataFrame:
    """Incidents of fetched pages in the columns of ``landed`` incidents, one row for each id.

    If an id stands on several pages, the last page counts.  Records without an id are left out.
    """
    sent = StructType([StructField(f.name, StringType()) if f.name in ("latitude", "longitude") else f
                       for f in landed if f.name != LOADED])
    records = (feed_records(pages, sent).filter(F.col("id").isNotNull())
               .withColumns({c: _coordinate(F.col(c)) for c in ("latitude", "longitude")}))
    return (latest_per_key(records, ["id"], ["page"]).withColumn(LOADED, loaded.cast(landed[LOADED].dataType))
            .select(*landed.names))


def follow_incidents(spark: SparkSession, source: str, landed: StructType, root: str) -> DataFrame:
    """Merge what the service ``source`` has published since the last call; returns all stored incidents.

    ``source`` is a format that ``register_feed`` made.  Under ``root`` lie the stored incidents, the
    received pages, the failed ones (see ``pages_that_failed``) and the progress of the stream.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        session, received = batch.sparkSession, f"{root}/pages/{batch_id}"
        write_table(batch, received)
        pages = read_back(session, received, batch)
        merge_batch(session, incidents_from_pages(pages, landed, F.current_timestamp()), f"{root}/incidents", ["id"],
                    keep=[LOADED])
        merge_batch(session, failed_pages(pages), f"{root}/failed", ["page"], replaced=pages)

    run_available(spark.readStream.format(source).load(), merge, f"{root}/progress")
    stored = read_merged(spark, f"{root}/incidents")
    return spark.createDataFrame([], landed) if stored is None else stored


def pages_that_failed(spark: SparkSession, root: str) -> DataFrame | None:
    """Pages without an answer at their last request, or None before the first batch."""
    return read_merged(spark, f"{root}/failed")
