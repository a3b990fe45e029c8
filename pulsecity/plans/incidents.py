"""Gunfire incident products: reshaped incidents, victims, landing, gates and alerts.

Incidents arrive as nested records, fetched again on later days.  Reshaping is a
projection of higher-order functions over the nested arrays (no shuffle); the
only shuffle is the one-row-per-id selection, which is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsecity.functions.delaytext import delay_text
from pulsecity.functions.text import trim_ws
from pulsecity.functions.timecols import from_local, to_local
from pulsecity.operators.dedup import first_per_key
from pulsecity.operators.incremental import append_new, read_or_none
from pulsecity.operators.merged import upsert
from pulsecity.operators.spatial import nearest
from pulsecity.plans.registry import NEAREST_K, cameras_clean
from pulsecity.session import LOCAL_TZ, scratch_path
from pulsecity.sources.tables import load, read_back, write_table

# Reasons that raise an incident alert, compared ignoring case and outer white space.
WATCHED_REASONS = ("tiroteio", "bala perdida", "ataque a agentes")
# Local wall-clock parameters of the alert run.
ALERT_NOW_LOCAL = "2024-02-01 00:00:00"
ALERT_CURSOR_LOCAL = "2024-01-15 00:00:00"
TOP_REASONS = 5
DEAD = "Morto"


def _flag(c):
    t = F.lower(trim_ws(c))
    return F.when(t == "true", True).when(t == "false", False)


def _names(arr):
    return F.transform(F.coalesce(arr, F.array()), lambda x: x["name"])


def kept_incidents(raw: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """First fetched version of each incident, dropping those dated after their load."""
    first = first_per_key(raw, ["id"], ["timestamp_insercao"])
    return (first.withColumn("data_ocorrencia", to_local(F.col("date"), tz))
            .filter(~(F.col("data_ocorrencia") > F.col("timestamp_insercao"))))


VICTIM = ("struct<id:string,situacao:string,idade:bigint,genero:string,local:string,"
          "circunstancias:array<string>>")


def incidents_nested(raw: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """One reshaped row per incident with reason names and a compact victim list."""
    kept = kept_incidents(raw, tz)
    victims = F.array_distinct(F.transform(
        F.coalesce(F.col("victims"), F.array()),
        lambda v: F.struct(v["id"].alias("id"), v["situation"].alias("situacao"),
                           v["age"].alias("idade"), v["genre"]["name"].alias("genero"),
                           v["place"]["name"].alias("local"),
                           _names(v["circumstances"]).alias("circunstancias"))))
    reasons = F.array_sort(F.array_distinct(F.filter(
        _names(F.col("contextInfo.complementaryReasons")), lambda x: x.isNotNull())))
    return (kept.select(
        F.col("id").alias("id_ocorrencia"), F.col("documentNumber").alias("numero"),
        F.col("address").alias("endereco"), F.col("state.name").alias("estado"),
        F.col("city.name").alias("cidade"), F.col("neighborhood.name").alias("bairro"),
        "latitude", "longitude", "data_ocorrencia",
        _flag(F.col("policeAction")).alias("acao_policial"),
        _flag(F.col("agentPresence")).alias("presenca_agente"),
        F.col("contextInfo.mainReason.name").alias("motivo_principal"),
        reasons.alias("motivos_complementares"),
        victims.alias("vitimas"), "timestamp_insercao")
        .withColumn("n_vitimas", F.size("vitimas"))
        .withColumn("n_mortos", F.size(F.filter("vitimas", lambda v: v["situacao"] == DEAD)))
        .select("id_ocorrencia", "numero", "endereco", "estado", "cidade", "bairro", "latitude",
                "longitude", "data_ocorrencia", "acao_policial", "presenca_agente", "motivo_principal",
                "motivos_complementares", "vitimas", "n_vitimas", "n_mortos", "timestamp_insercao"))


def incident_victims(raw: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """One flat row per victim of each kept incident."""
    kept = kept_incidents(raw, tz)
    v = F.col("v")
    nm = lambda s: F.when(s.isNotNull(), s["name"])
    return (kept.select("id", "data_ocorrencia", F.col("neighborhood.name").alias("bairro"),
                        F.explode("victims").alias("v"))
            .select(F.col("id").alias("id_ocorrencia"), v["id"].alias("id_vitima"), "data_ocorrencia",
                    "bairro", v["situation"].alias("situacao"), v["age"].alias("idade"),
                    nm(v["ageGroup"]).alias("faixa_etaria"), nm(v["genre"]).alias("genero"),
                    v["race"].alias("raca"), v["agentPosition"].isNotNull().alias("agente"),
                    F.when(v["circumstances"].isNotNull(), F.size(v["circumstances"]))
                    .alias("n_circunstancias")))


def with_landing_month(raw: DataFrame) -> DataFrame:
    """Fetched rows unchanged plus ``ano_mes``, the 'yyyy-MM' of their load time."""
    return raw.withColumn("ano_mes", F.date_format("timestamp_insercao", "yyyy-MM"))


def batch_gate(raw: DataFrame) -> DataFrame:
    """Per local load day, in day order: pass the batch when its top document number moved.

    The running maximum is a window over one row per day (already aggregated).
    """
    days = (raw.groupBy(F.to_date("timestamp_insercao").alias("dia"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.max(F.col("documentNumber").try_cast("bigint")).alias("max_document")))
    before = F.max("max_document").over(Window.orderBy("dia").rowsBetween(Window.unboundedPreceding, -1))
    return days.withColumn("passed", F.coalesce(
        (F.col("rows") > 0) & (F.col("max_document") > F.coalesce(before, F.lit(0))), F.lit(False)))


def top_incident_reasons(nested: DataFrame, n: int = TOP_REASONS) -> DataFrame:
    """The ``n`` most frequent main reasons (ties by name), ranked 1..n."""
    top = (nested.groupBy("motivo_principal").agg(F.count(F.lit(1)).alias("incidents"))
           .orderBy(F.desc("incidents"), F.asc("motivo_principal")).limit(n))
    w = Window.orderBy(F.desc("incidents"), F.asc("motivo_principal"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "motivo_principal", "incidents")


def alert_delay(nested: DataFrame, now_local: str = ALERT_NOW_LOCAL) -> DataFrame:
    """Seconds since each incident and the same as Portuguese text."""
    now = F.to_timestamp_ntz(F.lit(now_local))
    secs = F.timestamp_diff("SECOND", F.col("data_ocorrencia"), now)
    return nested.select("id_ocorrencia", secs.alias("segundos"), delay_text(secs).alias("atraso"))


def incident_nearest_cameras(nested: DataFrame, cameras: DataFrame, k: int = NEAREST_K) -> DataFrame:
    """The k nearest cameras of each incident, without a distance cap."""
    near = nearest(nested, ["id_ocorrencia"], "latitude", "longitude",
                   cameras, "codigo", "latitude", "longitude", k=k, right_cols=["nome"])
    return near.select("id_ocorrencia", F.col("codigo").alias("codigo_camera"),
                       F.col("nome").alias("nome_camera"), "rank", "distance_m")


def matches_reasons(reasons=WATCHED_REASONS):
    watched = [r.lower() for r in reasons]
    norm = lambda c: F.lower(trim_ws(c))
    return (norm(F.col("motivo_principal")).isin(*watched)
            | F.exists("motivos_complementares", lambda x: norm(x).isin(*watched)))


def _alerted(nested: DataFrame, cameras: DataFrame, now_local: str, cursor_local: str, reasons) -> DataFrame:
    """Incidents loaded after the cursor whose reasons are watched, with age text, route and cameras.

    Nearest cameras are searched for the alerted incidents only.
    """
    now = F.to_timestamp_ntz(F.lit(now_local))
    fresh = nested.filter((F.col("timestamp_insercao") > F.to_timestamp_ntz(F.lit(cursor_local)))
                          & matches_reasons(reasons))
    cams = (incident_nearest_cameras(fresh, cameras).groupBy("id_ocorrencia")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "codigo_camera", "nome_camera", "distance_m")))
                 .alias("_cameras")))
    secs = F.timestamp_diff("SECOND", F.col("data_ocorrencia"), now)
    return (fresh.join(cams, "id_ocorrencia", "left")
            .withColumn("atraso", delay_text(secs))
            .withColumn("canal", F.when(F.to_date("data_ocorrencia") == F.to_date(now), "hoje")
                        .otherwise("retroativo"))
            .withColumn("_cameras", F.coalesce("_cameras", F.array())))


def incident_alerts(nested: DataFrame, cameras: DataFrame, now_local: str = ALERT_NOW_LOCAL,
                    cursor_local: str = ALERT_CURSOR_LOCAL, reasons=WATCHED_REASONS) -> DataFrame:
    """Alert rows for incidents loaded after the cursor whose reasons are watched."""
    return (_alerted(nested, cameras, now_local, cursor_local, reasons)
            .select("id_ocorrencia", "data_ocorrencia", "motivo_principal", "n_vitimas", "atraso", "canal",
                    F.transform("_cameras", lambda c: c["codigo_camera"]).alias("cameras"),
                    "timestamp_insercao"))


def _line(label: str, items: Column) -> Column:
    """``label`` and the non-NULL items on one line; NULL without any item."""
    kept = F.transform(F.filter(items, lambda x: x.isNotNull()), lambda x: F.regexp_replace(x, r"\r\n|\r|\n", " "))
    return F.when(F.size(kept) > 0, F.concat(F.lit(label), F.array_join(kept, ", ")))


def incident_alert_messages(nested: DataFrame, cameras: DataFrame, now_local: str = ALERT_NOW_LOCAL,
                            cursor_local: str = ALERT_CURSOR_LOCAL, reasons=WATCHED_REASONS) -> DataFrame:
    """The message to send for each alerted incident: reasons, flags, victims and nearest cameras."""
    yes_no = lambda c: F.array(F.when(F.col(c), "sim").otherwise("não"))
    one = lambda c: F.array(F.col(c))
    head = F.array(
        _line("Atraso: ", one("atraso")),
        _line("Data: ", F.array(F.date_format("data_ocorrencia", "yyyy-MM-dd HH:mm:ss"))),
        _line("Local: ", one("endereco")),
        _line("Motivo principal: ", one("motivo_principal")),
        _line("Motivos secundários: ", F.col("motivos_complementares")),
        _line("Ação policial: ", yes_no("acao_policial")),
        _line("Presença de agentes: ", yes_no("presenca_agente")))
    victims = F.transform("vitimas", lambda v: _line(
        "Vítima: ", F.array(v["situacao"], v["genero"], v["idade"].cast("string"))))
    near = F.transform("_cameras", lambda c: _line(
        "Câmera: ", F.array(c["rank"].cast("string"), c["codigo_camera"], F.upper(c["nome_camera"]),
                            F.format_string("%.2f", c["distance_m"]))))
    # array_join leaves out NULL lines.
    return (_alerted(nested, cameras, now_local, cursor_local, reasons)
            .select("id_ocorrencia", "canal", F.array_join(F.concat(head, victims, near), "\n").alias("mensagem"),
                    "timestamp_insercao"))


REPORT_COLUMNS = ["id_report", "id_source", "id_report_original", "data_report", "orgaos", "categoria",
                  "tipo_subtipo", "descricao", "logradouro", "numero_logradouro", "latitude", "longitude",
                  "updated_at"]
TIPO_SUBTIPO = "array<struct<tipo:string,subtipo:array<string>>>"
INCIDENT_SOURCE = "FC"
INCIDENT_AGENCY = "Fogo Cruzado"
INCIDENT_CATEGORY = "Tiroteio"


def incident_reports(nested: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Incidents in the unified report shape; the street is the address before '-' or ','."""
    reasons = F.array_distinct(F.transform(
        F.filter(F.concat(F.array(F.col("motivo_principal")), F.col("motivos_complementares")),
                 lambda x: x.isNotNull()), lambda x: F.lower(x)))
    return nested.select(
        F.concat(F.lit(INCIDENT_SOURCE), F.col("id_ocorrencia")).alias("id_report"),
        F.lit(INCIDENT_SOURCE).alias("id_source"),
        F.col("id_ocorrencia").alias("id_report_original"),
        from_local(F.col("data_ocorrencia"), tz).alias("data_report"),
        F.array(F.lit(INCIDENT_AGENCY)).alias("orgaos"),
        F.lit(INCIDENT_CATEGORY).alias("categoria"),
        F.array(F.struct(F.lower("motivo_principal").alias("tipo"), reasons.alias("subtipo")))
        .cast(TIPO_SUBTIPO).alias("tipo_subtipo"),
        F.lit("").alias("descricao"),
        trim_ws(F.regexp_extract("endereco", r"^([^,\-]*)", 1)).alias("logradouro"),
        F.lit("").alias("numero_logradouro"),
        "latitude", "longitude",
        from_local(F.col("timestamp_insercao"), tz).alias("updated_at"))


# --------------------------------------------------------------------------- jobs

def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents_nested(load(spark, data_dir, "gunfire_incidents"))


def run_incidents_nested(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge reshaped incidents into the stored incident table, adding only new ids."""
    path = target or scratch_path(spark, "incidents")
    return append_new(spark, load_incidents(spark, data_dir), path, ["id_ocorrencia"])


def run_incident_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_victims(load(spark, data_dir, "gunfire_incidents"))


def run_land_incidents(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append the fetched records to a landing table partitioned by load month."""
    landed = with_landing_month(load(spark, data_dir, "gunfire_incidents"))
    path = target or scratch_path(spark, "incident_landing")
    write_table(landed, path, partition_by=["ano_mes"], mode="append")
    return read_back(spark, path, landed).select("id", "documentNumber", "date", "timestamp_insercao",
                                                 "ano_mes")


def run_incident_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_gate(load(spark, data_dir, "gunfire_incidents"))


def run_top_incident_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_incident_reasons(load_incidents(spark, data_dir))


def run_alert_delay_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_delay(load_incidents(spark, data_dir))


def run_incident_nearest_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_nearest_cameras(load_incidents(spark, data_dir),
                                    cameras_clean(load(spark, data_dir, "city_cameras")))


def _append_alerts(spark: SparkSession, data_dir: str, path: str, build) -> DataFrame:
    """Append alerts built by ``build``; each run starts after the greatest load time in the outbox."""
    sent = read_or_none(spark, path)
    cursor = next_alert_cursor(sent).first()["cursor"] if sent is not None else None
    alerts = build(load_incidents(spark, data_dir), cameras_clean(load(spark, data_dir, "city_cameras")),
                   cursor_local=str(cursor or ALERT_CURSOR_LOCAL))
    return append_new(spark, alerts, path, ["id_ocorrencia"]).drop("timestamp_insercao")


def run_incident_alerts(spark: SparkSession, data_dir: str, outbox: str | None = None) -> DataFrame:
    """Alert rows appended to an outbox, each incident once."""
    return _append_alerts(spark, data_dir, outbox or scratch_path(spark, "incident_alert_outbox"), incident_alerts)


def run_incident_alert_messages(spark: SparkSession, data_dir: str, outbox: str | None = None) -> DataFrame:
    """Messages appended to an outbox, each incident once."""
    return _append_alerts(spark, data_dir, outbox or scratch_path(spark, "incident_message_outbox"),
                          incident_alert_messages)


def next_alert_cursor(outbox: DataFrame) -> DataFrame:
    """The cursor to save after a run: the greatest load time alerted."""
    return outbox.agg(F.max("timestamp_insercao").alias("cursor"))


def run_incident_reports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Incident reports merged into the stored report table by id_report."""
    path = target or scratch_path(spark, "incident_reports")
    return upsert(spark, incident_reports(load_incidents(spark, data_dir)), path, ["id_report"])


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state what the products above return.

KEPT_INCIDENTS_SQL = """
SELECT *, timezone('America/Sao_Paulo', date) AS data_ocorrencia
FROM gunfire_incidents
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp_insercao) = 1
    AND NOT (timezone('America/Sao_Paulo', date) > timestamp_insercao)
"""

INCIDENT_VICTIMS_SQL = f"""
WITH kept AS ({KEPT_INCIDENTS_SQL})
SELECT id AS id_ocorrencia, v.id AS id_vitima, data_ocorrencia, neighborhood.name AS bairro,
       v.situation AS situacao, v.age AS idade, v.ageGroup.name AS faixa_etaria, v.genre.name AS genero,
       v.race AS raca, v.agentPosition IS NOT NULL AS agente, len(v.circumstances) AS n_circunstancias
FROM kept, UNNEST(victims) AS t(v)
"""

TOP_INCIDENT_REASONS_SQL = f"""
WITH kept AS ({KEPT_INCIDENTS_SQL}),
counts AS (SELECT contextInfo.mainReason.name AS motivo_principal, count(*) AS incidents FROM kept GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, motivo_principal ASC NULLS FIRST) AS INTEGER) AS rank,
       motivo_principal, incidents
FROM counts
QUALIFY rank <= 5
"""

ALERT_DELAY_TEXT_SQL = f"""
WITH kept AS ({KEPT_INCIDENTS_SQL}),
d AS (
  SELECT id AS id_ocorrencia,
         CAST(trunc((epoch_us(TIMESTAMP '2024-02-01 00:00:00') - epoch_us(data_ocorrencia)) / 1e6) AS BIGINT) AS s
  FROM kept
),
parts AS (
  SELECT id_ocorrencia, s,
         list_filter([
           CASE WHEN s // 86400 > 0 THEN (s // 86400) || CASE WHEN s // 86400 = 1 THEN ' dia' ELSE ' dias' END END,
           CASE WHEN s % 86400 // 3600 > 0 THEN (s % 86400 // 3600)
                || CASE WHEN s % 86400 // 3600 = 1 THEN ' hora' ELSE ' horas' END END,
           CASE WHEN s % 3600 // 60 > 0 THEN (s % 3600 // 60)
                || CASE WHEN s % 3600 // 60 = 1 THEN ' minuto' ELSE ' minutos' END END,
           CASE WHEN s % 60 > 0 THEN (s % 60) || CASE WHEN s % 60 = 1 THEN ' segundo' ELSE ' segundos' END END
         ], lambda x: x IS NOT NULL) AS p
  FROM d
)
SELECT id_ocorrencia, s AS segundos,
       CASE WHEN s < 0 THEN NULL
            WHEN s = 0 THEN '0 segundos'
            WHEN len(p) = 1 THEN p[1]
            ELSE array_to_string(p[1:len(p) - 1], ', ') || ' e ' || p[len(p)] END AS atraso
FROM parts
"""

INCIDENT_BATCH_GATE_SQL = """
WITH days AS (
  SELECT CAST(timestamp_insercao AS DATE) AS dia, count(*) AS rows,
         max(TRY_CAST(documentNumber AS BIGINT)) AS max_document
  FROM gunfire_incidents GROUP BY 1
)
SELECT dia, rows, max_document,
       coalesce(rows > 0 AND max_document > coalesce(max(max_document) OVER (
           ORDER BY dia ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), false) AS passed
FROM days
"""

LAND_INCIDENTS_SQL = """
SELECT id, documentNumber, date, timestamp_insercao, strftime(timestamp_insercao, '%Y-%m') AS ano_mes
FROM gunfire_incidents
"""

_TRIM_SQL = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"

INCIDENTS_NESTED_SQL = f"""
WITH kept AS ({KEPT_INCIDENTS_SQL}),
shaped AS (
  SELECT *,
         [{{'id': v.id, 'situacao': v.situation, 'idade': v.age, 'genero': v.genre.name, 'local': v.place.name,
            'circunstancias': [c.name FOR c IN coalesce(v.circumstances, [])]}}
          FOR v IN coalesce(victims, [])] AS _v
  FROM kept
)
SELECT id AS id_ocorrencia, documentNumber AS numero, address AS endereco, state.name AS estado,
       city.name AS cidade, neighborhood.name AS bairro, latitude, longitude, data_ocorrencia,
       CASE lower({_TRIM_SQL.format('policeAction')}) WHEN 'true' THEN true WHEN 'false' THEN false END
         AS acao_policial,
       CASE lower({_TRIM_SQL.format('agentPresence')}) WHEN 'true' THEN true WHEN 'false' THEN false END
         AS presenca_agente,
       contextInfo.mainReason.name AS motivo_principal,
       list_sort(list_distinct([r.name FOR r IN coalesce(contextInfo.complementaryReasons, [])]))
         AS motivos_complementares,
       list_filter(_v, lambda x, i: list_position(_v, x) = i) AS vitimas,
       CAST(len(list_filter(_v, lambda x, i: list_position(_v, x) = i)) AS INTEGER) AS n_vitimas,
       CAST(len(list_filter(list_filter(_v, lambda x, i: list_position(_v, x) = i),
                            lambda x: x.situacao = 'Morto')) AS INTEGER) AS n_mortos,
       timestamp_insercao
FROM shaped
"""

INCIDENT_REPORTS_SQL = f"""
WITH n AS ({INCIDENTS_NESTED_SQL}),
r AS (
  SELECT *, list_transform(list_filter(list_prepend(motivo_principal, motivos_complementares),
                                       lambda x: x IS NOT NULL), lambda x: lower(x)) AS _r
  FROM n
)
SELECT 'FC' || id_ocorrencia AS id_report, 'FC' AS id_source, id_ocorrencia AS id_report_original,
       timezone('America/Sao_Paulo', data_ocorrencia) AS data_report, ['Fogo Cruzado'] AS orgaos,
       'Tiroteio' AS categoria,
       [{{'tipo': lower(motivo_principal), 'subtipo': list_filter(_r, lambda x, i: list_position(_r, x) = i)}}]
         AS tipo_subtipo,
       '' AS descricao, {_TRIM_SQL.format("regexp_extract(endereco, '^([^,\\-]*)', 1)")} AS logradouro,
       '' AS numero_logradouro, latitude, longitude,
       timezone('America/Sao_Paulo', timestamp_insercao) AS updated_at
FROM r
"""
