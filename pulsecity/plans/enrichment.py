"""Model- and geocoder-backed enrichment of reports, messages and addresses.

Each task renders a prompt from report columns, calls the caller's model through
:func:`pulsecity.operators.enrich.infer` and parses the JSON answer into typed
columns.  Rows already enriched (a stored result table) are skipped before any call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsecity.operators.enrich import ClientFactory, comma_list, infer, joined, parse_response, render_prompt
from pulsecity.operators.incremental import only_new
from pulsecity.operators.merged import update_matched, upsert
from pulsecity.operators.streets import match_streets
from pulsecity.session import scratch_path
from pulsecity.sources.tables import load, load_list

SAFETY_PROMPT = (
    "Decida se o relato abaixo trata de segurança pública (crime, violência, risco à população ou ação "
    "policial). Responda só com JSON: {{\"is_related\": true|false, \"reason\": \"...\"}}.\n\nRelato: {text}")
LABELS_PROMPT = (
    "Classifique o relato em uma ou mais categorias desta lista, usando os nomes exatos: {labels}.\n"
    "{examples}Responda só com JSON: {{\"categorias\": [\"...\"]}}.\n\nRelato: {text}")
ENTITIES_PROMPT = (
    "Extraia do relato os tipos de evento, os locais, as pessoas e o momento do fato. Use listas "
    "separadas por vírgula e \"não informado\" quando faltar informação. Responda só com JSON: "
    "{{\"event_types\": \"...\", \"places\": \"...\", \"people\": \"...\", \"event_time\": \"...\", "
    "\"reasoning\": \"...\"}}.\n\nData do relato: {date}\nRelato: {text}")
THREAT_PROMPT = (
    "Avalie o relato para a equipe de monitoramento. Responda só com JSON: {{\"topic\": \"...\", "
    "\"scope\": \"local|regional|cidade\", \"threat_level\": \"baixo|médio|alto\", \"title\": \"...\", "
    "\"minutes_ahead\": 0}} onde minutes_ahead é em quantos minutos o fato deve ocorrer após o relato."
    "\n\nFonte: {source}\nData: {date}\nEndereço: {address}\nTipos: {types}\nRelato: {text}")
JUDGE_PROMPT = (
    "O relato está relacionado ao contexto monitorado? Responda só com JSON: {{\"is_related\": true|false, "
    "\"reasons\": \"...\", \"confidence\": 0.0}}.\n\nContexto: {context_name} ({context_type}) — "
    "{context_description}. Local: {context_place}, {context_address}.\n\nRelato ({date}): {text}")
NEWS_PROMPT = (
    "A mensagem abaixo é uma notícia? Se for, diga a localidade citada. Responda só com JSON: "
    "{{\"is_news\": true|false, \"locality\": \"...\"}}.\n\nMensagem: {text}")

SAFETY_SCHEMA = "is_related boolean, reason string"
LABELS_SCHEMA = "categorias array<string>"
ENTITIES_SCHEMA = "event_types string, places string, people string, event_time string, reasoning string"
THREAT_SCHEMA = "topic string, scope string, threat_level string, title string, minutes_ahead int"
JUDGE_SCHEMA = "is_related boolean, reasons string, confidence double"
NEWS_SCHEMA = "is_news boolean, locality string"


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


USAGE_COLUMNS = ("finish_reason", "input_tokens", "output_tokens", "attempts")


def _usage(keep: bool) -> list[str]:
    return list(USAGE_COLUMNS) if keep else []


def classify_safety(reports: DataFrame, factory: ClientFactory, keep_usage: bool = False, **call) -> DataFrame:
    """``id_report, is_safety_related, reason, error``; blank text or a failed call gives false.

    ``keep_usage`` adds the call's finish reason, token counts and attempts.
    """
    prompt = F.when(~_blank(F.col("descricao")), render_prompt(SAFETY_PROMPT, {"text": F.col("descricao")}))
    out = infer(reports, ["id_report"], prompt, factory, **call)
    ans = parse_response(F.col("response"), SAFETY_SCHEMA)
    return out.select("id_report", F.coalesce(ans["is_related"], F.lit(False)).alias("is_safety_related"),
                      ans["reason"].alias("reason"), "error", *_usage(keep_usage))


def _examples_text(examples: Sequence[tuple[str, Sequence[str]]], labels: Sequence[str]) -> str:
    kept = [(t, [c for c in cats if c in labels]) for t, cats in examples]
    kept = [(t, cats) for t, cats in kept if cats]
    if not kept:
        return ""
    lines = "".join(f"- \"{t}\" → {', '.join(cats)}\n" for t, cats in kept)
    return f"Exemplos:\n{lines}"


def classify_labels(reports: DataFrame, factory: ClientFactory, labels: Sequence[str],
                    fallback: str, examples: Sequence[tuple[str, Sequence[str]]] = (),
                    keep_usage: bool = False, **call) -> DataFrame:
    """``id_report, categorias, error``: known labels only, the fallback when none is left."""
    prompt = render_prompt(LABELS_PROMPT, {"labels": F.lit(", ".join(labels)),
                                           "examples": F.lit(_examples_text(examples, labels)),
                                           "text": F.col("descricao")})
    prompt = F.when(~_blank(F.col("descricao")), prompt)
    out = infer(reports, ["id_report"], prompt, factory, **call)
    allowed = F.array(*[F.lit(x) for x in labels])
    got = F.array_distinct(F.filter(F.coalesce(parse_response(F.col("response"), LABELS_SCHEMA)["categorias"],
                                               F.array().cast("array<string>")),
                                    lambda c: F.array_contains(allowed, c)))
    return out.select("id_report", F.when(F.size(got) > 0, got).otherwise(F.array(F.lit(fallback)))
                      .alias("categorias"), "error", *_usage(keep_usage))


def extract_entities(reports: DataFrame, factory: ClientFactory, keep_usage: bool = False, **call) -> DataFrame:
    """``id_report, event_types, places, people`` (clean arrays), ``event_time, reasoning, error``."""
    prompt = F.when(~_blank(F.col("descricao")), render_prompt(
        ENTITIES_PROMPT, {"date": F.date_format("data_report", "yyyy-MM-dd HH:mm"), "text": F.col("descricao")}))
    out = infer(reports, ["id_report"], prompt, factory, **call)
    ans = parse_response(F.col("response"), ENTITIES_SCHEMA)
    missing = ("não informado", "n/a")
    text_or_null = lambda c: F.when(~_blank(c) & ~F.lower(F.trim(c)).isin(*missing), F.trim(c))
    return out.select("id_report", comma_list(ans["event_types"]).alias("event_types"),
                      comma_list(ans["places"]).alias("places"), comma_list(ans["people"]).alias("people"),
                      text_or_null(ans["event_time"]).alias("event_time"),
                      text_or_null(ans["reasoning"]).alias("reasoning"), "error", *_usage(keep_usage))


def assess_reports(reports: DataFrame, factory: ClientFactory, assessed: DataFrame | None = None,
                   **call) -> DataFrame:
    """Topic, scope, threat level, title and predicted time of reports not assessed yet."""
    todo = only_new(reports, assessed, ["id_report"])
    types = F.transform(F.coalesce(F.col("tipo_subtipo"), F.array()), lambda t: t["tipo"])
    prompt = render_prompt(THREAT_PROMPT, {
        "source": F.col("id_source"), "date": F.date_format("data_report", "yyyy-MM-dd HH:mm"),
        "address": F.concat_ws(", ", "logradouro", "numero_logradouro"), "types": joined(types),
        "text": F.col("descricao")})
    out = infer(todo, ["id_report", "data_report"], F.when(~_blank(F.col("descricao")), prompt), factory, **call)
    ans = parse_response(F.col("response"), THREAT_SCHEMA)
    return (out.select("id_report", "data_report", ans["topic"].alias("topic"), ans["scope"].alias("scope"),
                    F.lower(ans["threat_level"]).alias("threat_level"), ans["title"].alias("title"),
                    ans["minutes_ahead"].alias("minutes_ahead"),
                    F.timestamp_add("MINUTE", F.coalesce(ans["minutes_ahead"], F.lit(0)), F.col("data_report"))
                    .alias("predicted_time"), "error"))


def judge_pairs(pairs: DataFrame, reports: DataFrame, contexts: DataFrame, factory: ClientFactory,
                judged: DataFrame | None = None, **call) -> DataFrame:
    """``id_report, id_contexto, is_related, reasons, confidence, error`` for pairs not judged yet."""
    todo = only_new(pairs.select("id_report", "id_contexto"), judged, ["id_report", "id_contexto"])
    rep = reports.select("id_report", "data_report", "descricao").dropDuplicates(["id_report"])
    ctx = contexts.select("id_contexto", "nome", "tipo", F.col("descricao").alias("ctx_descricao"),
                          "local", "endereco")
    full = todo.join(rep, "id_report").join(ctx, "id_contexto")
    prompt = render_prompt(JUDGE_PROMPT, {
        "context_name": F.col("nome"), "context_type": F.col("tipo"),
        "context_description": F.col("ctx_descricao"), "context_place": F.col("local"),
        "context_address": F.col("endereco"), "date": F.date_format("data_report", "yyyy-MM-dd HH:mm"),
        "text": F.col("descricao")})
    out = infer(full, ["id_report", "id_contexto"], prompt, factory, **call)
    ans = parse_response(F.col("response"), JUDGE_SCHEMA)
    return out.select("id_report", "id_contexto", F.coalesce(ans["is_related"], F.lit(False)).alias("is_related"),
                      ans["reasons"].alias("reasons"), ans["confidence"].alias("confidence"), "error")


def tag_messages(messages: DataFrame, factory: ClientFactory, tagged: DataFrame | None = None,
                 **call) -> DataFrame:
    """``feed, id, is_news, locality, error`` for non-empty messages not tagged yet."""
    todo = only_new(messages.filter(~_blank(F.col("texto"))), tagged, ["feed", "id"])
    out = infer(todo, ["feed", "id"], render_prompt(NEWS_PROMPT, {"text": F.col("texto")}), factory, **call)
    ans = parse_response(F.col("response"), NEWS_SCHEMA)
    return out.select("feed", "id", F.coalesce(ans["is_news"], F.lit(False)).alias("is_news"),
                      F.when(~_blank(ans["locality"]), F.trim(ans["locality"])).alias("locality"), "error")


GEOCODE_SCHEMA = "latitude double, longitude double, formatted_address string, state string"


def geocode_addresses(addresses: DataFrame, address: str, factory: ClientFactory | None = None,
                      miss_as_zero: bool = False, streets: DataFrame | None = None, **call) -> DataFrame:
    """Distinct addresses with coordinates, formatted address and state.

    Addresses in ``streets``, a list of known streets, are answered from there; the geocoder is asked
    for the others only.  It answers each address with JSON (or nothing for a miss).  A miss stays
    NULL, or becomes (0, 0) with ``miss_as_zero``.  Each distinct address is looked up once.
    """
    out = addresses.select(F.col(address).alias("address")).filter(~_blank(F.col("address"))).distinct()
    found = ["latitude", "longitude", "formatted_address", "state"]
    if streets is not None:
        known = match_streets(out, "address", streets).select(
            "address", "latitude", "longitude", F.col("endereco_formatado").alias("formatted_address"),
            F.col("estado").alias("state"))
        out = out.join(known, "address", "left").withColumn("known", F.col("latitude").isNotNull())
    else:
        kinds = ("double", "double", "string", "string")
        out = out.select("address", *[F.lit(None).cast(t).alias(c) for c, t in zip(found, kinds)],
                         F.lit(False).alias("known"))
    if factory is None:
        out = out.withColumn("error", F.when(~F.col("known"), F.lit("unknown street")))
    else:
        out = infer(out, ["address", "known", *found], F.when(~F.col("known"), F.col("address")), factory, **call)
        ans = parse_response(F.col("response"), GEOCODE_SCHEMA)
        out = out.select("address", *[F.coalesce(F.col(c), ans[c]).alias(c) for c in found],
                         F.when(~F.col("known"), F.col("error")).alias("error"))
    if miss_as_zero:
        out = out.fillna(0.0, ["latitude", "longitude"])
    return out.select("address", *found, "error")


def fill_coordinates(df: DataFrame, address: str, found: DataFrame) -> DataFrame:
    """Fill missing coordinates of ``df`` from geocoded addresses (present values are kept)."""
    g = found.select(F.col("address").alias("_addr"), F.col("latitude").alias("_glat"),
                     F.col("longitude").alias("_glon"), "formatted_address", "state")
    out = df.join(g, df[address] == g["_addr"], "left")
    return (out.withColumn("latitude", F.coalesce("latitude", "_glat"))
            .withColumn("longitude", F.coalesce("longitude", "_glon"))
            .drop("_addr", "_glat", "_glon"))


def backfill_complaint_coordinates(spark: SparkSession, batch: DataFrame, table_path: str,
                                   geocoder: ClientFactory | None, patched_at: Column,
                                   streets: DataFrame | None = None, **call) -> DataFrame:
    """Geocode the batch's complaints that name a street but lack coordinates; patch the table.

    ``batch`` is staged complaint rows; ``table_path`` holds the nested complaint table.
    Each distinct address is looked up once, in ``streets`` first; complaints whose address is found
    get its coordinates in the stored table and ``loaded_at`` = ``patched_at``.  Misses and
    complaints that are not stored are left alone.  Returns the stored table.
    """
    from pulsecity.plans.complaints import complaint_addresses, complaints_wide

    addresses = complaint_addresses(complaints_wide(batch)).filter(F.col("geocodable"))
    found = (geocode_addresses(addresses, "endereco", geocoder, streets=streets, **call)
             .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    patch = (addresses.join(found, addresses["endereco"] == found["address"])
             .select("id_denuncia", found["latitude"], found["longitude"]))
    return update_matched(spark, table_path, patch, ["id_denuncia"], ["latitude", "longitude"],
                          stamp=("loaded_at", patched_at))


# Local wall-clock time stamped on the complaints that the backfill patches.
PATCHED_AT_LOCAL = "2024-02-01 00:00:00"


def run_address_geocoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint and media addresses without coordinates, looked up in the list of known streets."""
    from pulsecity.plans.complaints import complaint_addresses, complaints_wide

    addresses = complaint_addresses(complaints_wide(load(spark, data_dir, "complaint_feed")))
    media = load(spark, data_dir, "media_items")
    no_place = _blank(F.col("latitude")) | _blank(F.col("longitude"))
    both = (addresses.filter("geocodable").select(F.col("endereco").alias("address"))
            .unionByName(media.filter(no_place).select(F.col("main_location_full_address").alias("address"))))
    return geocode_addresses(both, "address", streets=load_list(spark, data_dir, "city_lists", "gazetteer"))


def run_complaint_geocode_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored complaint table after its missing coordinates are filled from known streets."""
    from pulsecity.plans.complaints import complaints_nested

    feed, path = load(spark, data_dir, "complaint_feed"), scratch_path(spark, "complaint_table_geocoded")
    upsert(spark, complaints_nested(feed), path, ["id_denuncia"])
    return backfill_complaint_coordinates(spark, feed, path, None, F.to_timestamp_ntz(F.lit(PATCHED_AT_LOCAL)),
                                          streets=load_list(spark, data_dir, "city_lists", "gazetteer"))


# --------------------------------------------------------------------------- run statistics

def usage_stats(results: DataFrame, price_in_per_1k: float = 0.0, price_out_per_1k: float = 0.0) -> DataFrame:
    """One row for a run kept with ``keep_usage``: requests, failures, tokens and cost.

    Prices are per thousand input and output tokens.  Calls that report no token use
    count as zero tokens.
    """
    tin, tout = F.coalesce(F.sum("input_tokens"), F.lit(0)), F.coalesce(F.sum("output_tokens"), F.lit(0))
    return results.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.sum("attempts").alias("attempts"),
        tin.alias("input_tokens"), tout.alias("output_tokens"),
        F.avg(F.coalesce(F.col("input_tokens"), F.lit(0)) + F.coalesce(F.col("output_tokens"), F.lit(0)))
        .alias("mean_tokens"),
        (tin * F.lit(price_in_per_1k / 1000) + tout * F.lit(price_out_per_1k / 1000)).alias("cost"))


def top_labels(labelled: DataFrame, col: str = "categorias", n: int = 5) -> DataFrame:
    """The ``n`` most frequent labels of a multi-label column, ranked 1..n (ties by label).

    Labels are counted with a partial aggregate; only the (small) table of label counts
    is ordered.
    """
    counts = labelled.select(F.explode(col).alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("reports"))
    top = counts.orderBy(F.desc("reports"), F.asc("label")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("reports"), F.asc("label")))
    return top.select(rank.cast("int").alias("rank"), "label", "reports")


def classification_summary(safety: DataFrame, entities: DataFrame) -> DataFrame:
    """Statistics of a classification run, one row per statistic (``statistic``, ``value``).

    Reports classified, share flagged as safety related, distinct event types found, and
    mean places, people and event types per report.  Each input is read once, so models
    that answer lazily are called once per report.
    """
    # A report's row is repeated for each of its event types; only the first one counts for the means.
    events = entities.select("places", "people", "event_types", F.posexplode_outer("event_types").alias("_pos", "_event"))
    once = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    runs = [
        safety.agg(F.count(F.lit(1)).alias("reports"),
                   F.avg(F.col("is_safety_related").cast("int")).alias("safety_related_share")),
        events.agg(F.count_distinct("_event").alias("distinct_event_types"),
                   *[F.avg(F.when(once, F.size(c))).alias(f"{c}_per_report")
                     for c in ("places", "people", "event_types")]),
    ]
    flat = [r.select(*[F.col(c).cast("double").alias(c) for c in r.columns])
            .unpivot([], r.columns, "statistic", "value") for r in runs]
    return flat[0].unionByName(flat[1])
