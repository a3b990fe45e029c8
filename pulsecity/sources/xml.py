"""Complaint exports in XML: one ``<denuncia>`` element per complaint.

The complaint service exports ISO-8859-1 XML.  Scalar fields of a complaint are
attributes of ``<denuncia>``; its agencies, extra tags, subjects, people and statuses
are child lists; the address and the GPS point are child elements.  Each export file is
named after its load time (``yyyyMMdd_HHmmss_ffffff...``), which becomes the staged
``file_name`` of its complaints.  Exports can be bundled into larger files, as one small file
for each load does not scale; every ``<denuncia>`` then names its export in ``arquivo``.

Spark's XML source parses the export files into ``<denuncia>`` records on the
executors, many files in parallel, under a fixed schema (no inference pass).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.functions.text import trim_ws

XML_CHARSET = "ISO-8859-1"
ROW_TAG = "denuncia"

# Schema of one <denuncia> element as Spark's XML source reads it: attributes carry a
# leading underscore, repeated children are arrays inside their list element.
COMPLAINT_XML_SCHEMA = """
    _id string, _numero string, _parentId string, _parentNumero string,
    _dataDenuncia string, _dataDifusao string, _imediata string, _arquivo string,
    orgaos struct<orgao: array<struct<_id: string, _nome: string, _tipo: string>>>,
    xptos struct<xpto: array<struct<_id: string, _nome: string>>>,
    assuntos struct<assunto: array<struct<_cla_cd: string, _tpa_cd: string, _ass_principal: string,
                                           classe: string, tipo: string>>>,
    endereco struct<endereco: string, den_logr_tp: string, den_logr_ds: string, den_logr_num: string,
                    den_logr_cmpl: string, bairro: string, den_logr_subbairro: string, den_logr_cep: string,
                    den_loc_ref: string, municipio: string, estado: string>,
    gps struct<lat: string, long: string>,
    envolvidos struct<envolvido: array<struct<_env_cd: string,
        dados: struct<nome: string, vulgo: string, sexo: string, idade: string>,
        caracteristicas: struct<pele: string, estatura: string, porte: string, cabelos: string,
                                olhos: string, outras: string>>>>,
    relato string,
    resultados struct<status: array<string>>
"""

# The load stamp that names an export, with the rest of that path segment.
_STAMPED_NAME = r"(\d{8}_\d{6}_\d{6}[^/]*)"


def _text(c: Column) -> Column:
    """A missing attribute or element reads as ''."""
    return F.coalesce(c, F.lit(""))


def _stripped(c: Column) -> Column:
    return trim_ws(_text(c))


def _list(items: Column, blank: Column, fn) -> Column:
    """Mapped child list; a missing or empty list becomes one blank element."""
    mapped = F.transform(F.coalesce(items, F.array()), fn)
    return F.when(F.size(mapped) > 0, mapped).otherwise(F.array(blank))


def complaints_from_xml(records: DataFrame, file_path: Column) -> DataFrame:
    """``<denuncia>`` records as staged complaint rows (the columns of the complaint feed)."""
    blank = F.lit("")
    e = lambda f: _stripped(F.col(f"endereco.{f}"))
    return records.select(
        _text(F.col("_id")).alias("id"), _text(F.col("_numero")).alias("numero"),
        _text(F.col("_parentId")).alias("parent_id"), _text(F.col("_parentNumero")).alias("parent_numero"),
        _text(F.col("_dataDenuncia")).alias("data_denuncia"),
        _text(F.col("_dataDifusao")).alias("data_difusao"), _text(F.col("_imediata")).alias("imediata"),
        _list(F.col("orgaos.orgao"), F.struct(blank.alias("id"), blank.alias("nome"), blank.alias("tipo")),
              lambda o: F.struct(_text(o["_id"]).alias("id"), _text(o["_nome"]).alias("nome"),
                                 _text(o["_tipo"]).alias("tipo"))).alias("orgaos"),
        _list(F.col("xptos.xpto"), F.struct(blank.alias("id"), blank.alias("nome")),
              lambda x: F.struct(_text(x["_id"]).alias("id"), _text(x["_nome"]).alias("nome"))).alias("xptos"),
        _list(F.col("assuntos.assunto"),
              F.struct(*[blank.alias(n) for n in ("cla_cd", "tpa_cd", "ass_principal", "classe", "tipo")]),
              lambda a: F.struct(a["_cla_cd"].alias("cla_cd"), a["_tpa_cd"].alias("tpa_cd"),
                                 a["_ass_principal"].alias("ass_principal"),
                                 _stripped(a["classe"]).alias("classe"),
                                 _stripped(a["tipo"]).alias("tipo"))).alias("assuntos"),
        e("den_logr_tp").alias("logradouro_tipo"), e("den_logr_ds").alias("logradouro"),
        e("den_logr_num").alias("numero_logradouro"), e("den_logr_cmpl").alias("complemento"),
        e("bairro").alias("bairro"), e("den_logr_subbairro").alias("subbairro"),
        e("den_logr_cep").alias("cep"), e("den_loc_ref").alias("referencia"),
        e("municipio").alias("municipio"), e("estado").alias("estado"),
        _stripped(F.col("gps.lat")).alias("latitude"), _stripped(F.col("gps.long")).alias("longitude"),
        _text(F.col("relato")).alias("relato"),
        _list(F.col("resultados.status"), blank, _text).alias("status"),
        _list(F.col("envolvidos.envolvido"),
              F.struct(*[blank.alias(n) for n in ("env_cd", "nome", "vulgo", "sexo", "idade", "pele",
                                                  "estatura", "porte", "cabelos", "olhos", "outras")]),
              lambda p: F.struct(
                  p["_env_cd"].alias("env_cd"),
                  *[_stripped(p["dados"][f]).alias(f) for f in ("nome", "vulgo", "sexo", "idade")],
                  *[_stripped(p["caracteristicas"][f]).alias(f)
                    for f in ("pele", "estatura", "porte", "cabelos", "olhos", "outras")])).alias("envolvidos"),
        F.regexp_extract(F.coalesce(F.col("_arquivo"), file_path), _STAMPED_NAME, 1).alias("file_name"))


def read_complaint_xml(spark: SparkSession, path: str, charset: str = XML_CHARSET) -> DataFrame:
    """Every complaint of the XML exports under ``path`` as a staged complaint row.

    Text keeps its surrounding spaces where the service's parser keeps them (the report
    text, statuses, attributes) and is trimmed elsewhere.
    """
    records = (spark.read.format("xml").option("rowTag", ROW_TAG).option("charset", charset)
               .option("ignoreSurroundingSpaces", False).schema(COMPLAINT_XML_SCHEMA).load(path))
    return complaints_from_xml(records, F.col("_metadata.file_path"))
