"""Anonymous-complaint products: nested complaints, flat staging rows, merges and alerts.

A complaint is landed once per file that carries it.  The newest file wins for the
whole complaint (all of its child rows), which is a partial ``max`` per id joined
back, never a sort of a whole id group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.functions.text import squish, strip_accents, trim_ws
from pulsecity.functions.timecols import file_load_time, from_local, parse_wall
from pulsecity.operators.dedup import latest_batch, latest_per_key
from pulsecity.operators.incremental import append_new, read_or_none
from pulsecity.operators.merged import upsert
from pulsecity.operators.spatial import inside_any
from pulsecity.plans.incidents import REPORT_COLUMNS, TIPO_SUBTIPO
from pulsecity.session import LOCAL_TZ, scratch_path
from pulsecity.sources.staged import read_date_partitions, write_date_partitions
from pulsecity.sources.tables import load, load_list, read_back, write_table
from pulsecity.sources.xml import read_complaint_xml

COMPLAINT_DATE_FORMAT = "dd/MM/yyyy HH:mm"
# Address parts that carry no information, compared ignoring case.
ADDRESS_PLACEHOLDERS = ("ni", "0", "nan")
# Words that raise a complaint alert (regular expressions, matched in lower-cased text).
ALERT_KEYWORDS = ("tiroteio", "arma", "disparo")
KEYWORD_CURSOR_LOCAL = "2024-01-15 00:00:00"
CITY = "Porto Serena"
COMPLAINT_SOURCE = "DD"
UPSERT_SPLIT_LOCAL = "2024-01-16 00:00:00"

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def coordinate(c: Column) -> Column:
    t = trim_ws(c)
    return F.when(t.rlike(_NUMBER), t.cast("double"))


def _children(col: str, fields) -> Column:
    """Distinct non-blank child structs collected over the kept rows of one complaint."""
    everything = F.flatten(F.collect_list(F.coalesce(F.col(col), F.array())))
    keep = F.filter(everything, lambda e: e.isNotNull() & F.greatest(
        *[F.coalesce(e[f] != "", F.lit(True)) for f in fields]))
    return F.array_distinct(keep)


ORGAO_FIELDS = ("id", "nome", "tipo")
ASSUNTO_FIELDS = ("cla_cd", "tpa_cd", "ass_principal", "classe", "tipo")
ENVOLVIDO_FIELDS = ("env_cd", "nome", "vulgo", "sexo", "idade", "pele", "estatura", "porte",
                    "cabelos", "olhos", "outras")


def with_load_time(feed: DataFrame) -> DataFrame:
    return feed.withColumn("loaded_at", file_load_time(F.col("file_name")))


def newest_versions(feed: DataFrame) -> DataFrame:
    """All staged rows of each complaint's newest file (then newest broadcast time)."""
    staged = with_load_time(feed).withColumn(
        "_difusao", parse_wall(F.col("data_difusao"), COMPLAINT_DATE_FORMAT))
    return latest_batch(staged, ["id"], ["loaded_at", "_difusao"])


def nest_subjects(subjects: Column, main: str = "S") -> Column:
    """Subjects grouped by class, each with its distinct (type id, type, main flag) list.

    ``main`` is the value of ``ass_principal`` that marks a main subject.
    """
    classes = F.array_sort(F.array_distinct(F.transform(
        subjects, lambda a: F.struct(a["cla_cd"].alias("id_classe"), a["classe"].alias("classe")))))
    return F.transform(classes, lambda c: F.struct(
        c["id_classe"].alias("id_classe"), c["classe"].alias("classe"),
        F.array_sort(F.array_distinct(F.transform(
            F.filter(subjects, lambda a: a["cla_cd"].eqNullSafe(c["id_classe"])
                     & a["classe"].eqNullSafe(c["classe"])),
            lambda a: F.struct(a["tpa_cd"].alias("id_tipo"), a["tipo"].alias("tipo"),
                               (a["ass_principal"] == main).alias("principal"))))).alias("tipos")))


def complaints_wide(feed: DataFrame) -> DataFrame:
    """One row per complaint with nested children plus the raw address parts."""
    kept = newest_versions(feed)
    scalar_cols = ["numero", "data_denuncia", "data_difusao", "imediata", "logradouro_tipo", "logradouro",
                   "numero_logradouro", "bairro", "municipio", "estado", "latitude", "longitude",
                   "relato", "loaded_at"]
    statuses = F.array_sort(F.array_distinct(F.filter(
        F.flatten(F.collect_list(F.coalesce(F.col("status"), F.array()))),
        lambda s: s.isNotNull() & (s != ""))))
    grouped = kept.groupBy("id").agg(
        F.max(F.struct(*scalar_cols)).alias("_s"),
        _children("orgaos", ORGAO_FIELDS).alias("_orgaos"),
        _children("assuntos", ASSUNTO_FIELDS).alias("_assuntos"),
        _children("envolvidos", ENVOLVIDO_FIELDS).alias("_envolvidos"),
        statuses.alias("status"))
    s = lambda c: F.col(f"_s.{c}")
    return grouped.select(
        F.col("id").alias("id_denuncia"), s("numero").alias("numero_denuncia"),
        parse_wall(s("data_denuncia"), COMPLAINT_DATE_FORMAT).alias("data_denuncia"),
        parse_wall(s("data_difusao"), COMPLAINT_DATE_FORMAT).alias("data_difusao"),
        F.coalesce(s("imediata") == "S", F.lit(False)).alias("imediata"),
        F.array_sort(F.transform("_orgaos", lambda o: F.struct(o["id"].alias("id"), o["nome"].alias("nome"),
                                                              o["tipo"].alias("tipo")))).alias("orgaos"),
        nest_subjects(F.col("_assuntos")).alias("assuntos"),
        F.array_sort("_envolvidos").alias("envolvidos"),
        "status",
        squish(s("logradouro_tipo")).alias("logradouro_tipo"),
        squish(s("logradouro")).alias("logradouro"),
        squish(s("numero_logradouro")).alias("numero_logradouro"),
        squish(s("bairro")).alias("bairro"), squish(s("municipio")).alias("municipio"),
        squish(s("estado")).alias("estado"),
        coordinate(s("latitude")).alias("latitude"), coordinate(s("longitude")).alias("longitude"),
        s("relato").alias("relato"), s("loaded_at").alias("loaded_at"))


NESTED_COLUMNS = ["id_denuncia", "numero_denuncia", "data_denuncia", "data_difusao", "imediata", "orgaos",
                  "assuntos", "envolvidos", "status", "logradouro", "numero_logradouro", "bairro",
                  "municipio", "estado", "latitude", "longitude", "relato", "loaded_at"]


def complaints_nested(feed: DataFrame) -> DataFrame:
    """One nested row per complaint: newest file's version with its distinct children."""
    return complaints_wide(feed).select(*NESTED_COLUMNS)


# --------------------------------------------------------------------------- flat rows

FLAT_COLUMNS = ["id", "file_name", "orgao_id", "orgao_nome", "xpto_id", "xpto_nome", "cla_cd", "tpa_cd",
                "ass_principal", "status", "env_cd", "env_nome"]


def complaint_flat_rows(feed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Distinct rows of the cross product of each staged row's five child lists.

    Each list is pruned to the fields kept and de-duplicated before it is exploded,
    and an empty list contributes one all-NULL element.  ``carry`` names further
    columns of the staged row to keep on each of its flat rows.
    """
    carry = list(carry)
    small = feed.select(
        "id", "file_name", *carry,
        F.array_distinct(F.transform("orgaos", lambda o: F.struct(o["id"].alias("orgao_id"),
                                                                  o["nome"].alias("orgao_nome")))).alias("_o"),
        F.array_distinct(F.transform("xptos", lambda x: F.struct(x["id"].alias("xpto_id"),
                                                                 x["nome"].alias("xpto_nome")))).alias("_x"),
        F.array_distinct(F.transform("assuntos", lambda a: F.struct(
            a["cla_cd"].alias("cla_cd"), a["tpa_cd"].alias("tpa_cd"),
            a["ass_principal"].alias("ass_principal")))).alias("_a"),
        F.array_distinct("status").alias("_st"),
        F.array_distinct(F.transform("envolvidos", lambda e: F.struct(e["env_cd"].alias("env_cd"),
                                                                      e["nome"].alias("env_nome")))).alias("_e"))
    out = (small.withColumn("_o", F.explode_outer("_o")).withColumn("_x", F.explode_outer("_x"))
           .withColumn("_a", F.explode_outer("_a")).withColumn("status", F.explode_outer("_st"))
           .withColumn("_e", F.explode_outer("_e")))
    return out.select("id", "file_name", "_o.orgao_id", "_o.orgao_nome", "_x.xpto_id", "_x.xpto_nome",
                      "_a.cla_cd", "_a.tpa_cd", "_a.ass_principal", "status", "_e.env_cd",
                      "_e.env_nome", *carry).distinct()


EXPORT_COLUMNS = ["id", "file_name", "orgao_id", "cla_cd", "tpa_cd", "status", "env_cd"]


def complaint_export_rows(feed: DataFrame) -> DataFrame:
    """Flat rows plus year, month and date of the complaint (NULL when it does not parse).

    The complaint date rides along the explode, so no join back to the feed is needed.
    """
    flat = complaint_flat_rows(feed, carry=["data_denuncia"])
    d = parse_wall(F.col("data_denuncia"), COMPLAINT_DATE_FORMAT)
    return flat.select(*EXPORT_COLUMNS, F.year(d).alias("ano"), F.month(d).alias("mes"),
                       F.to_date(d).alias("data"))


def stage_export_rows(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Write a feed's export rows as CSV under ano=/mes=/data= folders and read the folders back."""
    rows = complaint_export_rows(feed)
    write_date_partitions(rows, path, ["ano", "mes", "data"])
    return read_date_partitions(spark, path, rows)


def ingest_complaints_xml(spark: SparkSession, xml_path: str, staging_path: str) -> DataFrame:
    """Parse the XML exports under ``xml_path`` and stage their flat rows under date folders.

    Returns the staged rows as read back from ``staging_path``.
    """
    return stage_export_rows(spark, read_complaint_xml(spark, xml_path), staging_path)


# --------------------------------------------------------------------------- sheet rows

LIST_SEPARATOR = ",\n"


def _cell_list(children: Column, text) -> Column:
    """The distinct texts of a child list in order, joined into one cell."""
    texts = F.filter(F.transform(children, text), lambda t: t.isNotNull())
    return F.array_join(F.array_sort(F.array_distinct(texts)), LIST_SEPARATOR)


def _person_text(e: Column) -> Column:
    labels = {"env_cd": "id: ", "nome": ", nome: ", "vulgo": ", vulgo: ", "sexo": ", sexo: ",
              "idade": ", idade: ", "pele": ", pele: "}
    return F.concat(*[F.coalesce(F.concat(F.lit(label), e[field]), F.lit("")) for field, label in labels.items()])


def _plain_number(c: Column) -> Column:
    """A double as decimal text without an exponent, its value unchanged."""
    text = c.cast("string")
    full = F.regexp_replace(F.format_string("%.20f", c), r"\.?0+\z", "")
    return F.when(text.contains("E"), full).otherwise(text)


def complaint_sheet_rows(nested: DataFrame) -> DataFrame:
    """Complaints as text columns for a spreadsheet, each child list joined into one cell."""
    stamp = lambda c: F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    cells = {
        "id_denuncia": F.col("id_denuncia"),
        "data_denuncia": stamp("data_denuncia"), "data_difusao": stamp("data_difusao"),
        "bairro": F.col("bairro"),
        "latitude": _plain_number(F.col("latitude")), "longitude": _plain_number(F.col("longitude")),
        "orgaos": _cell_list(F.col("orgaos"), lambda o: F.concat(o["id"], F.lit(" - "), o["nome"], F.lit(" - "),
                                                                 o["tipo"])),
        "assuntos": _cell_list(F.col("assuntos"), lambda a: a["classe"]),
        "envolvidos": _cell_list(F.col("envolvidos"), _person_text),
        "relato": F.col("relato"),
    }
    return nested.select(*[F.coalesce(c, F.lit("")).alias(name) for name, c in cells.items()])


# --------------------------------------------------------------------------- historical export

HISTORY_MAIN_SUBJECT = "1"
FULL_COLUMNS = ["id_denuncia", "fonte", "numero_denuncia", "data_denuncia", "data_difusao", "orgaos", "assuntos",
                "latitude", "longitude", "relato"]


def _code_names(codes: DataFrame, kind: str, code: str, name: str) -> DataFrame:
    return (codes.filter(F.col("lista") == kind).groupBy(F.col("codigo").alias(code))
            .agg(F.min(trim_ws(F.col("descricao"))).alias(name)))


def historical_complaints(history: DataFrame, agencies: DataFrame, subjects: DataFrame, codes: DataFrame,
                          city: str = CITY) -> DataFrame:
    """The city's complaints of the old export, newest version each, with named agencies and subjects."""
    newest = latest_per_key(history, ["den_cd"], ["den_dt_alt"])
    kept = newest.filter(F.lower(trim_ws(F.col("den_logr_mun"))) == city.lower())
    kind = F.when(F.col("dex_dit_cd") == "1", "OPERACIONAL").when(F.col("dex_dit_cd") == "2", "INFORMATIVA")
    sent_to = (agencies.join(_code_names(codes, "orgao", "dex_ext_cd", "nome"), "dex_ext_cd", "left")
               .groupBy(F.col("dex_den_cd").alias("den_cd"))
               .agg(F.array_sort(F.collect_set(F.struct(F.col("dex_ext_cd").alias("id"), "nome",
                                                        kind.alias("tipo")))).alias("orgaos")))
    about = (subjects.join(_code_names(codes, "classe", "ass_cla_cd", "classe"), "ass_cla_cd", "left")
             .join(_code_names(codes, "tipo", "ass_tpa_cd", "tipo"), "ass_tpa_cd", "left")
             .groupBy(F.col("ass_den_cd").alias("den_cd"))
             .agg(F.collect_set(F.struct(F.col("ass_cla_cd").alias("cla_cd"), "classe",
                                         F.col("ass_tpa_cd").alias("tpa_cd"), "tipo", "ass_principal")).alias("_a")))
    number = F.concat_ws(".", "den_numero", F.month("den_dt_rec").cast("string"), F.year("den_dt_rec").cast("string"))
    return (kept.join(sent_to, "den_cd", "left").join(about, "den_cd", "left")
            .withColumn("_a", F.coalesce("_a", F.array()))
            .select(F.col("den_cd").alias("id_denuncia"), F.lit("historico").alias("fonte"),
                    number.alias("numero_denuncia"), F.col("den_dt_rec").alias("data_denuncia"),
                    F.col("den_dt_alt").alias("data_difusao"), F.coalesce("orgaos", F.array()).alias("orgaos"),
                    nest_subjects(F.col("_a"), HISTORY_MAIN_SUBJECT).alias("assuntos"),
                    coordinate(F.col("den_gps_lat")).alias("latitude"),
                    coordinate(F.col("den_gps_long")).alias("longitude"),
                    trim_ws(F.col("den_texto")).alias("relato")))


def complaints_full(nested: DataFrame, historical: DataFrame) -> DataFrame:
    """Live complaints, and those of the old export that the live feed does not hold."""
    live = nested.withColumn("fonte", F.lit("api")).select(*FULL_COLUMNS)
    return live.unionByName(historical.join(nested.select("id_denuncia"), "id_denuncia", "left_anti"))


# --------------------------------------------------------------------------- addresses

def _part(c: Column) -> Column:
    t = trim_ws(c)
    return F.when((t != "") & ~F.lower(t).isin(*ADDRESS_PLACEHOLDERS), t)


def complaint_addresses(wide: DataFrame) -> DataFrame:
    """One geocodable address per complaint, skipping placeholder parts, with quality flags."""
    street = _part(F.col("logradouro"))
    first = F.when(street.isNotNull(), F.concat_ws(" ", _part(F.col("logradouro_tipo")), street))
    parts = F.array(first, _part(F.col("numero_logradouro")), _part(F.col("bairro")),
                    _part(F.col("municipio")), _part(F.col("estado")))
    kept = F.filter(parts, lambda p: p.isNotNull())
    has_xy = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
              & (F.col("latitude") != 0) & (F.col("longitude") != 0))
    valid = street.isNotNull()
    return wide.select("id_denuncia",
                       F.when(F.size(kept) > 0, F.array_join(kept, ", ")).alias("endereco"),
                       has_xy.alias("has_coordinates"), valid.alias("valid_address"),
                       (valid & ~has_xy).alias("geocodable"))


# --------------------------------------------------------------------------- alerts

def keyword_alerts(nested: DataFrame, cursor_local: str = KEYWORD_CURSOR_LOCAL,
                   keywords=ALERT_KEYWORDS) -> DataFrame:
    """Complaints loaded after the cursor whose text mentions a watched keyword."""
    pattern = "|".join(f"(?:{k})" for k in keywords)
    return (nested.filter((F.col("loaded_at") > F.to_timestamp_ntz(F.lit(cursor_local)))
                          & F.lower(F.col("relato")).rlike(pattern))
            .select("id_denuncia", "data_denuncia", "bairro", "relato", "loaded_at"))


# --------------------------------------------------------------------------- reports

def _same_city(c: Column, city: str) -> Column:
    return F.upper(strip_accents(trim_ws(c))) == F.upper(strip_accents(F.lit(city)))


def complaint_reports(nested: DataFrame, districts: DataFrame, city: str = CITY,
                      tz: str = LOCAL_TZ) -> DataFrame:
    """Complaints in the unified report shape; points claiming the city but outside it are nulled."""
    located = inside_any(nested, "latitude", "longitude", districts, "geometry", "_inside")
    outside = _same_city(F.col("municipio"), city) & ~F.col("_inside")
    return located.select(
        F.concat(F.lit(COMPLAINT_SOURCE), F.col("id_denuncia")).alias("id_report"),
        F.lit(COMPLAINT_SOURCE).alias("id_source"),
        F.col("id_denuncia").alias("id_report_original"),
        from_local(F.col("data_denuncia"), tz).alias("data_report"),
        F.transform("orgaos", lambda o: o["nome"]).alias("orgaos"),
        F.lit(None).cast("string").alias("categoria"),
        F.transform("assuntos", lambda a: F.struct(
            a["classe"].alias("tipo"), F.transform(a["tipos"], lambda t: t["tipo"]).alias("subtipo")))
        .cast(TIPO_SUBTIPO).alias("tipo_subtipo"),
        F.col("relato").alias("descricao"), "logradouro", "numero_logradouro",
        F.when(outside, F.lit(None).cast("double")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(outside, F.lit(None).cast("double")).otherwise(F.col("longitude")).alias("longitude"),
        from_local(F.col("loaded_at"), tz).alias("updated_at")).select(*REPORT_COLUMNS)


# --------------------------------------------------------------------------- jobs

def load_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints_nested(load(spark, data_dir, "complaint_feed"))


def run_complaints_nested(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Nest the staged feed and merge it into the stored complaint table by id."""
    path = target or scratch_path(spark, "complaints")
    return upsert(spark, load_complaints(spark, data_dir), path, ["id_denuncia"])


def run_complaint_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_flat_rows(load(spark, data_dir, "complaint_feed"))


def run_complaint_staging_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write flat rows as CSV under ano=/mes=/data= folders and read the folders back."""
    feed = load(spark, data_dir, "complaint_feed")
    return stage_export_rows(spark, feed, out or scratch_path(spark, "complaint_staging"))


def split_feed(feed: DataFrame, split_local: str = UPSERT_SPLIT_LOCAL) -> tuple[DataFrame, DataFrame]:
    """Staged rows loaded before ``split_local`` and the rest."""
    t = file_load_time(F.col("file_name"))
    before = F.coalesce(t < F.to_timestamp_ntz(F.lit(split_local)), F.lit(False))
    return feed.filter(before), feed.filter(~before)


UPSERT_COLUMNS = ["id_denuncia", "numero_denuncia", "data_denuncia", "data_difusao", "imediata", "status",
                  "latitude", "longitude", "loaded_at"]


def run_complaint_table_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the older complaints, then merge the newer batch into them by id."""
    old, new = split_feed(load(spark, data_dir, "complaint_feed"))
    path = target or scratch_path(spark, "complaint_table")
    upsert(spark, complaints_nested(old), path, ["id_denuncia"])
    return upsert(spark, complaints_nested(new), path, ["id_denuncia"]).select(*UPSERT_COLUMNS)


def run_complaint_sheet_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append complaints whose id is not there yet to the export table, and return the table."""
    path = target or scratch_path(spark, "complaint_sheet")
    return append_new(spark, complaint_sheet_rows(load_complaints(spark, data_dir)), path, ["id_denuncia"])


def run_complaints_full(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """First full load of the complaint table, partitioned by month of the complaint."""
    records = lambda name: load_list(spark, data_dir, "city_records", name)
    old = historical_complaints(records("complaint_history"), records("history_agencies"),
                                records("history_subjects"), load_list(spark, data_dir, "city_lists", "history_codes"))
    table = (complaints_full(load_complaints(spark, data_dir), old)
             .withColumn("mes", F.date_format("data_denuncia", "yyyy-MM")))
    path = target or scratch_path(spark, "complaints_full")
    write_table(table, path, partition_by=["mes"])
    return read_back(spark, path, table).drop("mes")


def run_complaint_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_addresses(complaints_wide(load(spark, data_dir, "complaint_feed")))


def run_keyword_alerts(spark: SparkSession, data_dir: str, outbox: str | None = None) -> DataFrame:
    """Keyword alerts appended to an outbox, each complaint once.

    A run starts after the greatest load time in the outbox.
    """
    path = outbox or scratch_path(spark, "keyword_alert_outbox")
    sent = read_or_none(spark, path)
    cursor = keyword_cursor(sent).first()["cursor"] if sent is not None else None
    alerts = keyword_alerts(load_complaints(spark, data_dir), str(cursor or KEYWORD_CURSOR_LOCAL))
    return append_new(spark, alerts, path, ["id_denuncia"])


def keyword_cursor(outbox: DataFrame) -> DataFrame:
    """The cursor to save after a run: the greatest load time alerted."""
    return outbox.agg(F.max("loaded_at").alias("cursor"))


def run_complaint_reports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Complaint reports merged into the stored report table by id_report."""
    reports = complaint_reports(load_complaints(spark, data_dir), load(spark, data_dir, "districts"))
    path = target or scratch_path(spark, "complaint_reports")
    return upsert(spark, reports, path, ["id_report"])


# --------------------------------------------------------------------------- reference SQL
# DuckDB statement over the landed tables that states what complaint_flat_rows returns:
# an empty child list contributes one element with NULL fields.

COMPLAINT_FLAT_ROWS_SQL = """
SELECT DISTINCT f.id, f.file_name, o.o.id AS orgao_id, o.o.nome AS orgao_nome, x.x.id AS xpto_id,
       x.x.nome AS xpto_nome, a.a.cla_cd, a.a.tpa_cd, a.a.ass_principal, s.s AS status, e.e.env_cd,
       e.e.nome AS env_nome
FROM complaint_feed f
LEFT JOIN LATERAL (SELECT unnest(f.orgaos) AS o) o ON true
LEFT JOIN LATERAL (SELECT unnest(f.xptos) AS x) x ON true
LEFT JOIN LATERAL (SELECT unnest(f.assuntos) AS a) a ON true
LEFT JOIN LATERAL (SELECT unnest(f.status) AS s) s ON true
LEFT JOIN LATERAL (SELECT unnest(f.envolvidos) AS e) e ON true
"""
