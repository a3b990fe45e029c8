"""Alert outboxes for reports related to watched contexts.

An alert goes to each subscriber of a context.  Pairs are grouped per subscriber and
report (collecting the report's contexts, a list bounded by the number of contexts),
given an id that hashes the sorted context ids, and dropped when that id was already
sent or the report is older than the look-back.  Delivery is not done here: the result
is appended to an outbox table that a sender reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.operators.dedup import first_per_key
from pulsecity.operators.enrich import ClientFactory
from pulsecity.operators.incremental import only_new, read_or_none
from pulsecity.plans import enrichment as E
from pulsecity.plans.contexts import context_nearby_events, report_context_matches
from pulsecity.sources.tables import write_table

LOOKBACK_MINUTES = 360
HIGH_THREAT = ("alto",)
# Words that make a digest high-risk when the first event type mentions them.
GUNFIRE_WORDS = ("tiro", "disparo", "bala", "arma de fogo")


def _lookback(ts: Column, now_utc: str, minutes: int) -> Column:
    now = F.to_timestamp(F.lit(now_utc))
    return (ts >= now - F.make_dt_interval(mins=F.lit(minutes))) & (ts <= now)


def _subscribers(contexts: DataFrame) -> DataFrame:
    return contexts.select("id_contexto", "nome", "city_wide", "solicitantes")


def group_alerts(judged: DataFrame, assessed: DataFrame, contexts: DataFrame, run_at_utc: str,
                 lookback_min: int = LOOKBACK_MINUTES, levels=HIGH_THREAT,
                 sent: DataFrame | None = None) -> DataFrame:
    """One alert per subscriber, report and city-wide flag for related, high-threat pairs."""
    rel = (judged.filter(F.col("is_related"))
           .join(assessed.filter(F.col("threat_level").isin(*levels))
                 .select("id_report", "data_report", "title", "threat_level", "predicted_time"), "id_report")
           .filter(_lookback(F.col("data_report"), run_at_utc, lookback_min))
           .join(_subscribers(contexts), "id_contexto"))
    fan = rel.withColumn("subscriber", F.explode("solicitantes"))
    grouped = (fan.groupBy("subscriber", "id_report", F.col("city_wide").alias("cidade_inteira"))
               .agg(F.array_sort(F.collect_set("id_contexto")).alias("contextos"),
                    F.array_sort(F.collect_set("nome")).alias("nomes_contextos"),
                    F.first("title", ignorenulls=True).alias("title"),
                    F.first("threat_level").alias("threat_level"),
                    F.min("data_report").alias("data_report"),
                    F.min("predicted_time").alias("predicted_time")))
    # A report can raise two alerts for a subscriber; sending one must not hold back the city-wide other.
    city_wide = F.when(F.col("cidade_inteira"), "cidade inteira")
    alert_id = F.sha2(F.concat_ws("|", "subscriber", "id_report", city_wide), 256)
    out = grouped.withColumn("id_alerta", alert_id).withColumn("run_at", F.to_timestamp(F.lit(run_at_utc)))
    return only_new(out, sent, ["id_alerta"])


def threat_message(alerts: DataFrame) -> DataFrame:
    """Message text for grouped threat alerts."""
    text = F.concat_ws("\n",
                       F.concat(F.lit("ALERTA ("), F.upper("threat_level"), F.lit("): "), F.coalesce("title", F.lit(""))),
                       F.concat(F.lit("Contextos: "), F.array_join("nomes_contextos", ", ")),
                       F.concat(F.lit("Relato: "), F.col("id_report"), F.lit(" em "),
                                F.date_format("data_report", "dd/MM/yyyy HH:mm")),
                       F.concat(F.lit("Previsto para: "), F.date_format("predicted_time", "dd/MM/yyyy HH:mm")))
    return alerts.withColumn("mensagem", text)


def threat_alerts(reports: DataFrame, contexts: DataFrame, model: ClientFactory, run_at_utc: str,
                  lookback_min: int = LOOKBACK_MINUTES, sent: DataFrame | None = None, **call) -> DataFrame:
    """Assess recent reports, match contexts, judge the pairs and group the alerts."""
    recent = reports.filter(_lookback(F.col("data_report"), run_at_utc, lookback_min))
    # Model answers are checkpointed: each call is made once, and a lost executor does not
    # make the model answer again.
    assessed = E.assess_reports(recent, model, **call).checkpoint()
    # Only high-threat reports raise alerts, so the model judges the pairs of these.
    high = assessed.filter(F.col("threat_level").isin(*HIGH_THREAT)).select("id_report")
    pairs = report_context_matches(recent.join(high, "id_report", "left_semi"), contexts)
    judged = E.judge_pairs(pairs, recent, contexts, model, **call).checkpoint()
    return threat_message(group_alerts(judged, assessed, contexts, run_at_utc, lookback_min, sent=sent))


def dedupe_reports(reports: DataFrame) -> DataFrame:
    """One report per normalised non-blank text: the earliest (ties by id)."""
    norm = F.lower(F.regexp_replace(F.trim(F.coalesce("descricao", F.lit(""))), r"\s+", " "))
    keyed = reports.withColumn("_text", norm).filter(F.col("_text") != "")
    return first_per_key(keyed, ["_text"], ["data_report", "id_report"]).drop("_text")


def relevance_digests(rows: DataFrame, contexts: DataFrame) -> DataFrame:
    """One digest per subscriber and report, listing its contexts; high risk on gunfire.

    The id names subscriber and report only, so a moved report or a renamed context is not sent again.
    """
    fan = rows.join(_subscribers(contexts), "id_contexto").withColumn("subscriber", F.explode("solicitantes"))
    where = F.when(F.col("distancia_m").isNull(), "cidade inteira").otherwise(F.format_string("%d m", "distancia_m"))
    per = (fan.groupBy("subscriber", "id_report")
           .agg(F.array_sort(F.collect_set(F.concat_ws(" — ", "nome", where)))
                .alias("contextos"),
                F.first("descricao").alias("descricao"), F.min("data_report").alias("data_report"),
                F.first("event_types").alias("event_types")))
    first_event = F.lower(F.coalesce(F.col("event_types")[0], F.lit("")))
    high = F.lit(False)
    for w in GUNFIRE_WORDS:
        high = high | first_event.contains(w)
    text = F.concat_ws("\n", F.concat(F.lit("Relato "), F.col("id_report"), F.lit(" — "),
                                      F.date_format("data_report", "dd/MM/yyyy HH:mm")),
                       F.concat(F.lit("Contextos: "), F.array_join("contextos", "; ")),
                       F.col("descricao"))
    alert_id = F.sha2(F.concat_ws("|", "subscriber", "id_report"), 256)
    return per.select(alert_id.alias("id_alerta"), "subscriber", "id_report", "data_report", "contextos",
                      F.when(high, "alto").otherwise("normal").alias("risco"), text.alias("mensagem"))


def relevance_alerts(reports: DataFrame, contexts: DataFrame, model: ClientFactory, geocoder: ClientFactory,
                     run_at_utc: str, lookback_min: int = LOOKBACK_MINUTES, sent: DataFrame | None = None,
                     **call) -> DataFrame:
    """De-duplicate, geocode, classify, extract, match nearby and city-wide contexts, judge and digest."""
    # Reports and pairs are used several times; building them costs as much as the calls.
    recent = dedupe_reports(reports.filter(_lookback(F.col("data_report"), run_at_utc, lookback_min))).checkpoint()
    missing = recent.filter(F.col("latitude").isNull() | F.col("longitude").isNull())
    found = E.geocode_addresses(missing.filter(F.col("logradouro").isNotNull()), "logradouro", geocoder,
                                **call).checkpoint()
    located = E.fill_coordinates(recent, "logradouro", found).drop("formatted_address", "state")
    safety = (E.classify_safety(located, model, **call).filter(F.col("is_safety_related"))
              .select("id_report").checkpoint())
    safe = located.join(safety, "id_report", "left_semi").checkpoint()
    entities = E.extract_entities(safe, model, **call).select("id_report", "event_types").checkpoint()
    everywhere = (report_context_matches(safe, contexts.filter("city_wide"))
                  .select("id_report", "id_contexto", F.lit(None).cast("bigint").alias("distancia_m")))
    near = (context_nearby_events(safe, contexts).unionByName(everywhere)
            .groupBy("id_report", "id_contexto").agg(F.min("distancia_m").alias("distancia_m"))).checkpoint()
    judged = E.judge_pairs(near, safe, contexts, model, **call).filter(F.col("is_related")).checkpoint()
    rows = (near.join(judged.select("id_report", "id_contexto"), ["id_report", "id_contexto"])
            .join(safe.select("id_report", "descricao", "data_report"), "id_report")
            .join(entities, "id_report", "left"))
    return only_new(relevance_digests(rows, contexts), sent, ["id_alerta"])


def append_outbox(spark: SparkSession, alerts: DataFrame, outbox: str) -> DataFrame:
    """Append alerts not yet in the outbox; returns the rows appended."""
    fresh = only_new(alerts, read_or_none(spark, outbox), ["id_alerta"]).checkpoint()
    write_table(fresh, outbox, mode="append")
    return fresh
