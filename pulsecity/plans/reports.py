"""Unified report feeds: tickets, media, chats, the union and what is derived from it.

Every feed is conformed to one report shape and the unified table is a lazy
``unionByName`` of the conformed feeds, so one plan reads each source once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.functions.timecols import from_local
from pulsecity.operators.dedup import latest_per_key
from pulsecity.operators.incremental import only_new, overwrite_partitions, read_or_none
from pulsecity.operators.merged import read_merged, upsert
from pulsecity.plans import complaints as C
from pulsecity.plans import incidents as I
from pulsecity.plans.incidents import REPORT_COLUMNS, TIPO_SUBTIPO
from pulsecity.session import LOCAL_TZ, scratch_path
from pulsecity.sources.tables import load, write_table

TICKET_SOURCE = "1746"
# (tipo, subtipo) pairs of city service tickets that become reports.
WATCHED_TICKET_TYPES = (("Ordem pública", "Ambulante irregular"),
                        ("Poluição sonora", "Som alto"),
                        ("Trânsito", "Sinal de trânsito apagado"))
# Source label of each media feed in the report table.
MEDIA_SOURCES = {"news": "notícia online", "press": "notícia impressa", "radio": "rádio",
                 "television": "televisão", "twitter": "twitter", "whatsapp": "whatsapp"}
CHAT_FEED = "telegram"
CITY = "Porto Serena"
EXPORTED_BEFORE_UTC = "2024-01-20 00:00:00"
SAMPLE_FRACTION = 0.10
SAMPLE_SEED = 42
CHUNK_LIMIT = 2000

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _text_double(c: Column) -> Column:
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t.rlike(_NUMBER), t.cast("double"))


def _open(name: str, dtype: str) -> Column:
    return F.lit(None).cast(dtype).alias(name)


# --------------------------------------------------------------------------- tickets

def ticket_reports(tickets: DataFrame, watched=WATCHED_TICKET_TYPES, tz: str = LOCAL_TZ) -> DataFrame:
    """Tickets of watched (type, subtype) pairs in the report shape, newest start per ticket."""
    latest = latest_per_key(tickets, ["id_chamado"], ["data_inicio"])
    cond = F.lit(False)
    for tipo, subtipo in watched:
        cond = cond | ((F.col("tipo") == tipo) & (F.col("subtipo") == subtipo))
    return latest.filter(cond).select(
        F.concat(F.lit(TICKET_SOURCE), F.col("id_chamado")).alias("id_report"),
        F.lit(TICKET_SOURCE).alias("id_source"),
        F.col("id_chamado").alias("id_report_original"),
        from_local(F.col("data_inicio"), tz).alias("data_report"),
        F.array(F.coalesce(F.col("nome_unidade_organizacional"), F.lit(""))).alias("orgaos"),
        "categoria",
        F.array(F.struct(F.col("tipo").alias("tipo"), F.array(F.col("subtipo")).alias("subtipo")))
        .cast(TIPO_SUBTIPO).alias("tipo_subtipo"),
        "descricao",
        F.col("id_logradouro").alias("logradouro"),
        F.col("numero_logradouro").cast("string").alias("numero_logradouro"),
        "latitude", "longitude", _open("updated_at", "timestamp"))


# --------------------------------------------------------------------------- media

MESSAGE_COLUMNS = ["feed", "id", "texto", "is_relevant", "tags", "datetime", "locations",
                   "main_location_city", "main_location_neighborhood", "main_location_street",
                   "latitude", "longitude", "timestamp_insercao"]


def compose_text(feed: Column) -> Column:
    """Labelled header lines then body; a NULL header is written as ''."""
    h = lambda c: F.coalesce(F.col(c), F.lit(""))
    news = F.concat(F.lit("Título: "), h("title"), F.lit("\nSubtítulo: "), h("subtitle"), F.lit("\n"),
                    F.col("text"), F.lit("\nAutoria: "), h("authors"))
    titled = F.concat(F.lit("Título: "), h("title"), F.lit("\n"), F.col("text"))
    return (F.when(feed == "news", news)
            .when(feed.isin("press", "radio", "television"), titled)
            .otherwise(F.col("text")))


def newest_items(items: DataFrame) -> DataFrame:
    """Items with text, newest load per (feed, id)."""
    return latest_per_key(items.filter(F.col("text").isNotNull()), ["feed", "id"], ["timestamp_insercao"])


def media_messages(items: DataFrame) -> DataFrame:
    """Items with text, newest load per (feed, id), with composed text and typed coordinates."""
    return newest_items(items).select(
        "feed", "id", compose_text(F.col("feed")).alias("texto"), "is_relevant", "tags", "datetime",
        "locations", "main_location_city", "main_location_neighborhood", "main_location_street",
        _text_double(F.col("latitude")).alias("latitude"),
        _text_double(F.col("longitude")).alias("longitude"), "timestamp_insercao")


def media_increment(items: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Items at or after each feed's greatest stored ``datetime`` (all items of a new feed)."""
    if stored is None:
        return items
    marks = stored.groupBy("feed").agg(F.max("datetime").alias("_mark"))
    return (items.join(marks, "feed", "left")
            .filter(F.coalesce(F.col("datetime") >= F.col("_mark"), F.lit(True)))
            .drop("_mark"))


def refresh_media_messages(spark: SparkSession, items: DataFrame, target: str) -> DataFrame:
    """One incremental run: read past each feed's mark and upsert by (feed, id)."""
    stored = read_merged(spark, target)
    fresh = media_messages(media_increment(items, stored))
    return upsert(spark, fresh, target, ["feed", "id"])


def _located(c: str) -> Column:
    both_null = F.col("main_location_street").isNull() & F.col("main_location_neighborhood").isNull()
    return F.when(both_null, F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def media_reports(messages: DataFrame, sources=MEDIA_SOURCES, city: str = CITY) -> DataFrame:
    """Relevant, tagged, in-city media items in the report shape."""
    mapping = F.create_map(*[x for k, v in sources.items() for x in (F.lit(k), F.lit(v))])
    kept = messages.filter(F.col("feed").isin(*sources) & F.col("is_relevant").eqNullSafe(True)
                           & (F.size("tags") > 0) & (F.col("main_location_city") == city))
    src = mapping[F.col("feed")]
    return kept.select(
        F.concat(src, F.col("id")).alias("id_report"), src.alias("id_source"),
        F.col("id").alias("id_report_original"), F.col("datetime").alias("data_report"),
        _open("orgaos", "array<string>"), _open("categoria", "string"),
        F.transform("tags", lambda t: F.struct(F.lower(t).alias("tipo"),
                                               F.array().cast("array<string>").alias("subtipo")))
        .cast(TIPO_SUBTIPO).alias("tipo_subtipo"),
        F.col("texto").alias("descricao"),
        F.coalesce("main_location_street", "main_location_neighborhood").alias("logradouro"),
        _open("numero_logradouro", "string"), _located("latitude"), _located("longitude"),
        F.col("timestamp_insercao").alias("updated_at"))


def chat_reports(messages: DataFrame, feed: str = CHAT_FEED, city: str = CITY) -> DataFrame:
    """News-related, in-city chat messages in the report shape."""
    kept = messages.filter((F.col("feed") == feed) & F.col("is_relevant").eqNullSafe(True)
                           & (F.col("main_location_city") == city))
    return kept.select(
        F.concat(F.lit(feed), F.col("id")).alias("id_report"), F.lit(feed).alias("id_source"),
        F.col("id").alias("id_report_original"), F.col("datetime").alias("data_report"),
        _open("orgaos", "array<string>"), _open("categoria", "string"),
        _open("tipo_subtipo", TIPO_SUBTIPO), F.col("texto").alias("descricao"),
        F.coalesce("main_location_street", "main_location_neighborhood").alias("logradouro"),
        _open("numero_logradouro", "string"), _located("latitude"), _located("longitude"),
        F.col("timestamp_insercao").alias("updated_at"))


# --------------------------------------------------------------------------- unified

def unified_reports(parts: list[DataFrame]) -> DataFrame:
    """All conformed feeds in one table (repeats kept)."""
    out = parts[0].select(*REPORT_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*REPORT_COLUMNS))
    return out


def report_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The conformed report feeds, each read from its landed table."""
    messages = media_messages(load(spark, data_dir, "media_items"))
    return [C.complaint_reports(C.load_complaints(spark, data_dir), load(spark, data_dir, "districts")),
            ticket_reports(load(spark, data_dir, "service_tickets")),
            I.incident_reports(I.load_incidents(spark, data_dir)),
            chat_reports(messages),
            media_reports(messages)]


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return unified_reports(report_feeds(spark, data_dir))


EXPORT_COLUMNS = ["id_report", "id_source", "data_report", "descricao", "latitude", "longitude"]


def as_export_rows(reports: DataFrame) -> DataFrame:
    """Report columns as text; times in UTC as 'yyyy-MM-dd HH:mm:ss'."""
    utc = F.to_utc_timestamp(F.col("data_report"), F.current_timezone())
    return reports.select("id_report", "id_source",
                          F.date_format(utc, "yyyy-MM-dd HH:mm:ss").alias("data_report"),
                          "descricao", F.col("latitude").cast("string").alias("latitude"),
                          F.col("longitude").cast("string").alias("longitude"))


def export_new_rows(spark: SparkSession, reports: DataFrame, export_path: str) -> DataFrame:
    """Append reports whose id is not yet in the export table; returns the rows appended."""
    exported = read_or_none(spark, export_path)
    new = only_new(as_export_rows(reports), exported, ["id_report"]).checkpoint()
    write_table(new, export_path, mode="append")
    return new


def sample_reports(reports: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Repeatable sample: a row is chosen by a hash of its id and the seed alone."""
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("id_report")), F.lit(buckets))
    return reports.filter(h < int(fraction * buckets)).select("id_report", "id_source", "data_report",
                                                              "descricao")


def feed_cursors(items: DataFrame) -> DataFrame:
    """Next fetch position per feed: one second after its latest item."""
    return (items.groupBy("feed")
            .agg(F.max("datetime").alias("last_datetime"), F.count_distinct("id").alias("items"))
            .select("feed", "last_datetime",
                    (F.col("last_datetime") + F.expr("INTERVAL 1 SECOND")).alias("next_from"), "items"))


def text_chunks(df: DataFrame, col: str, limit: int = CHUNK_LIMIT) -> Column:
    """Chunks of at most ``limit`` characters, cut at line ends; over-long lines are split first."""
    lines = F.split(F.col(col), "\n", -1)
    pieces = F.flatten(F.transform(lines, lambda ln: F.when(
        F.length(ln) <= limit, F.array(ln)).otherwise(F.transform(
            F.sequence(F.lit(0), F.ceil(F.length(ln) / limit).cast("int") - 1),
            lambda i: F.substring(ln, i * limit + 1, limit)))))
    start = F.struct(F.array().cast("array<string>").alias("done"), F.lit(None).cast("string").alias("cur"))

    def step(acc, p):
        fits = F.length(acc["cur"]) + 1 + F.length(p) <= limit
        return (F.when(acc["cur"].isNull(), F.struct(acc["done"].alias("done"), p.alias("cur")))
                .when(fits, F.struct(acc["done"].alias("done"), F.concat(acc["cur"], F.lit("\n"), p).alias("cur")))
                .otherwise(F.struct(F.concat(acc["done"], F.array(acc["cur"])).alias("done"), p.alias("cur"))))

    return F.aggregate(pieces, start, step, lambda acc: F.concat(acc["done"], F.array(acc["cur"])))


def media_text_chunks(messages: DataFrame, limit: int = CHUNK_LIMIT) -> DataFrame:
    """One row per message chunk, numbered from 1."""
    return (messages.select("feed", "id", F.posexplode(text_chunks(messages, "texto", limit)).alias("_i", "chunk"))
            .select("feed", "id", (F.col("_i") + 1).cast("int").alias("chunk_no"), "chunk"))


# --------------------------------------------------------------------------- jobs

def run_ticket_reports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ticket reports written over only the report dates present in this run."""
    reports = ticket_reports(load(spark, data_dir, "service_tickets"))
    path = target or scratch_path(spark, "ticket_reports")
    overwrite_partitions(reports.withColumn("data", F.to_date("data_report")), path, ["data"])
    return spark.read.schema(reports.schema).parquet(path).select(*REPORT_COLUMNS)


def run_media_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    path = target or scratch_path(spark, "media_messages")
    return refresh_media_messages(spark, load(spark, data_dir, "media_items"), path)


def run_media_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return media_reports(media_messages(load(spark, data_dir, "media_items")))


def run_chat_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat_reports(media_messages(load(spark, data_dir, "media_items")))


def run_unified_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_reports(spark, data_dir)


def run_export_new_reports(spark: SparkSession, data_dir: str, export_path: str | None = None) -> DataFrame:
    """Rows appended to the export table after the reports before the cut-off were exported."""
    reports = load_reports(spark, data_dir)
    path = export_path or scratch_path(spark, "report_export")
    if read_or_none(spark, path) is None:
        earlier = reports.filter(F.col("data_report") < F.to_timestamp(F.lit(EXPORTED_BEFORE_UTC)))
        write_table(as_export_rows(earlier), path)
    return export_new_rows(spark, reports, path)


def run_reports_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_reports(load_reports(spark, data_dir))


def run_feed_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_cursors(load(spark, data_dir, "media_items"))


def run_media_text_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return media_text_chunks(media_messages(load(spark, data_dir, "media_items")))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables (one view per table) that state what the
# products above return; the tests compare each product with its statement.

TICKET_REPORTS_SQL = """
WITH latest AS (
  SELECT * FROM service_tickets
  QUALIFY row_number() OVER (PARTITION BY id_chamado ORDER BY data_inicio DESC NULLS LAST,
          data_fim DESC NULLS LAST, id_tipo DESC NULLS LAST, tipo DESC NULLS LAST, id_subtipo DESC NULLS LAST, subtipo DESC NULLS LAST,
          categoria DESC NULLS LAST, descricao DESC NULLS LAST, nome_unidade_organizacional DESC NULLS LAST,
          id_logradouro DESC NULLS LAST, numero_logradouro DESC NULLS LAST, latitude DESC NULLS LAST,
          longitude DESC NULLS LAST) = 1
)
SELECT '1746' || id_chamado AS id_report, '1746' AS id_source, id_chamado AS id_report_original,
       timezone('America/Sao_Paulo', data_inicio) AS data_report,
       [coalesce(nome_unidade_organizacional, '')] AS orgaos, categoria,
       [{'tipo': tipo, 'subtipo': [subtipo]}] AS tipo_subtipo, descricao, id_logradouro AS logradouro,
       CAST(numero_logradouro AS VARCHAR) AS numero_logradouro, latitude, longitude,
       CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM latest
WHERE (tipo, subtipo) IN (('Ordem pública', 'Ambulante irregular'), ('Poluição sonora', 'Som alto'),
                          ('Trânsito', 'Sinal de trânsito apagado'))
"""

_NUMBER_SQL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'"

MEDIA_MESSAGES_SQL = f"""
WITH latest AS (
  SELECT * FROM media_items WHERE text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY timestamp_insercao DESC NULLS LAST) = 1
), trimmed AS (
  SELECT *, regexp_replace(latitude, '^\\s+|\\s+$', '', 'g') AS lat_t,
            regexp_replace(longitude, '^\\s+|\\s+$', '', 'g') AS lon_t
  FROM latest
)
SELECT feed, id,
       CASE WHEN feed = 'news' THEN 'Título: ' || coalesce(title, '') || chr(10) || 'Subtítulo: '
                                    || coalesce(subtitle, '') || chr(10) || text || chr(10) || 'Autoria: '
                                    || coalesce(authors, '')
            WHEN feed IN ('press', 'radio', 'television') THEN 'Título: ' || coalesce(title, '') || chr(10) || text
            ELSE text END AS texto,
       is_relevant, tags, datetime, locations, main_location_city, main_location_neighborhood,
       main_location_street,
       CASE WHEN regexp_full_match(lat_t, {_NUMBER_SQL}) THEN CAST(lat_t AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(lon_t, {_NUMBER_SQL}) THEN CAST(lon_t AS DOUBLE) END AS longitude,
       timestamp_insercao
FROM trimmed
"""

_REPORT_TAIL_SQL = """
       texto AS descricao, coalesce(main_location_street, main_location_neighborhood) AS logradouro,
       CAST(NULL AS VARCHAR) AS numero_logradouro,
       CASE WHEN main_location_street IS NULL AND main_location_neighborhood IS NULL THEN NULL
            ELSE latitude END AS latitude,
       CASE WHEN main_location_street IS NULL AND main_location_neighborhood IS NULL THEN NULL
            ELSE longitude END AS longitude,
       timestamp_insercao AS updated_at
"""

MEDIA_REPORTS_SQL = f"""
WITH m AS ({MEDIA_MESSAGES_SQL}), src AS (
  SELECT * FROM (VALUES ('news', 'notícia online'), ('press', 'notícia impressa'), ('radio', 'rádio'),
                        ('television', 'televisão'), ('twitter', 'twitter'), ('whatsapp', 'whatsapp'))
         AS s(feed, label)
)
SELECT src.label || m.id AS id_report, src.label AS id_source, m.id AS id_report_original,
       datetime AS data_report, CAST(NULL AS VARCHAR[]) AS orgaos, CAST(NULL AS VARCHAR) AS categoria,
       [{{'tipo': lower(t), 'subtipo': CAST([] AS VARCHAR[])}} FOR t IN tags] AS tipo_subtipo,
       {_REPORT_TAIL_SQL}
FROM m JOIN src USING (feed)
WHERE is_relevant AND len(tags) > 0 AND main_location_city = 'Porto Serena'
"""

CHAT_REPORTS_SQL = f"""
WITH m AS ({MEDIA_MESSAGES_SQL})
SELECT 'telegram' || id AS id_report, 'telegram' AS id_source, id AS id_report_original,
       datetime AS data_report, CAST(NULL AS VARCHAR[]) AS orgaos, CAST(NULL AS VARCHAR) AS categoria,
       CAST(NULL AS STRUCT(tipo VARCHAR, subtipo VARCHAR[])[]) AS tipo_subtipo,
       {_REPORT_TAIL_SQL}
FROM m
WHERE feed = 'telegram' AND is_relevant AND main_location_city = 'Porto Serena'
"""

FEED_CURSORS_SQL = """
SELECT feed, max(datetime) AS last_datetime, max(datetime) + INTERVAL 1 SECOND AS next_from,
       count(DISTINCT id) AS items
FROM media_items GROUP BY feed
"""
