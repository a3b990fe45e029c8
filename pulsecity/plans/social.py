"""Messages of the chat networks with the details of their channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.operators.dedup import first_per_key, latest_per_key
from pulsecity.operators.incremental import since_watermark
from pulsecity.operators.merged import read_merged, upsert
from pulsecity.session import scratch_path
from pulsecity.sources.tables import load_list

STATE = "PS"


def social_messages(posts: DataFrame, channels: DataFrame, state: str = STATE) -> DataFrame:
    """Newest version of each in-state message; a chat missing from the channel list has NULL details."""
    newest = latest_per_key(posts, ["id"], ["timestamp_creation"])
    known = first_per_key(channels.select(F.col("id").alias("chat_id"), "rede", F.col("name").alias("chat_name"),
                                          F.col("username").alias("chat_username")), ["chat_id"], ["rede"])
    return (newest.filter(F.upper("state") == state).join(known, "chat_id", "left")
            .select("id", "chat_id", "sender_id", "rede", "chat_name", "chat_username",
                    F.col("datetime").alias("timestamp_message"), "text", "locality", "latitude", "longitude",
                    "formatted_address", "state", "is_news_related", "timestamp_creation"))


def run_social_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge messages past the stored table's high-water mark into it by id."""
    path = target or scratch_path(spark, "social_messages")
    fresh = since_watermark(load_list(spark, data_dir, "city_records", "social_posts"), read_merged(spark, path),
                            "timestamp_creation")
    return upsert(spark, social_messages(fresh, load_list(spark, data_dir, "city_lists", "social_channels")), path,
                  ["id"])


SOCIAL_MESSAGES_SQL = """
WITH p AS (SELECT unnest(social_posts) FROM city_records WHERE social_posts IS NOT NULL),
c AS (SELECT unnest(social_channels) FROM city_lists WHERE social_channels IS NOT NULL),
newest AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp_creation DESC) = 1),
known AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY rede, name, username) = 1)
SELECT newest.id, chat_id, sender_id, rede, name AS chat_name, username AS chat_username,
       datetime AS timestamp_message, text, locality, latitude, longitude, formatted_address, state,
       is_news_related, timestamp_creation
FROM newest LEFT JOIN known ON known.id = chat_id
WHERE upper(state) = 'PS'
"""
