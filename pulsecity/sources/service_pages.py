"""Raw answers of the complaint and incident services, as their pages were received.

A page that broke off while it was sent still holds whole complaints.  They are recovered, the rest of
the page is set aside, and pages without any good copy are listed to be fetched again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.session import scratch_path
from pulsecity.sources.tables import load_list, write_table
from pulsecity.sources.xml import COMPLAINT_XML_SCHEMA, ROW_TAG, XML_CHARSET, complaints_from_xml

_OPENED = "file_name string, conteudo binary, whole boolean, elements array<binary>, rest binary"


def whole_elements(page: bytes, tag: str = ROW_TAG) -> tuple[bool, list[bytes], bytes]:
    """Whether a page is well-formed XML, its complete ``tag`` elements, and what follows the last one."""
    parser = expat.ParserCreate()
    begins, elements, end = [], [], 0
    closing = re.compile(rf"</{tag}\s*>".encode())

    def start(name: str, _) -> None:
        if name == tag:
            begins.append(parser.CurrentByteIndex)

    def stop(name: str) -> None:
        nonlocal end
        if name == tag:
            begin = begins.pop()
            if not begins:
                end = parser.CurrentByteIndex  # of the end tag, or behind an element without one
                if closing.match(page, end):
                    end = page.index(b">", end) + 1
                elements.append(page[begin:end])

    parser.StartElementHandler, parser.EndElementHandler = start, stop
    try:
        parser.Parse(page, True)
    except (expat.ExpatError, ValueError):
        return False, elements, page[end:]
    return True, elements, b""


def open_complaint_pages(pages: DataFrame) -> DataFrame:
    """Received pages (``file_name, conteudo``) with ``whole``, their complete ``elements`` and the ``rest``.

    A page without content is not whole; one without a name is left out.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            opened = [whole_elements(c or b"") for c in pdf["conteudo"]]
            for i, name in enumerate(("whole", "elements", "rest")):
                pdf[name] = pd.Series([o[i] for o in opened], index=pdf.index, dtype=object)
            yield pdf

    return pages.filter(F.col("file_name").isNotNull()).select("file_name", "conteudo").mapInPandas(run, _OPENED)


def complaints_from_pages(opened: DataFrame) -> DataFrame:
    """Staged complaint rows of all complete complaints; equal elements of repeated pages count once."""
    element = F.decode(F.col("element"), XML_CHARSET)
    record = F.from_xml(element, COMPLAINT_XML_SCHEMA, {"ignoreSurroundingSpaces": "false"})
    records = (opened.select("file_name", F.explode("elements").alias("element"))
               .groupBy("element").agg(F.min("file_name").alias("page"))
               .select(record.alias("record"), "page").select("record.*", "page"))
    return complaints_from_xml(records, F.col("page"))


def cut_off_rests(opened: DataFrame) -> DataFrame:
    """The unreadable end of each cut-off page, once for each distinct copy."""
    return opened.filter(~F.col("whole")).select("file_name", "rest").distinct()


def _sent_again(opened: DataFrame) -> DataFrame:
    """Names of pages with a cut-off copy that begins a whole page of another name, byte for byte.

    Both meet on the hash of their first 1, 2, 4, ... bytes: a cut-off page on the longest such
    beginning it has, whole pages on all of theirs.  What is longer than twice that cannot matter,
    so whole pages that begin alike are compared once.
    """
    begin = lambda size: F.substring("conteudo", F.lit(1), size)
    power = lambda k: F.expr(f"1 << {k}")
    cut = (opened.filter(~F.col("whole") & (F.length("conteudo") > 0))
           .select("file_name", "conteudo", F.floor(F.log2(F.length("conteudo"))).cast("int").alias("k"))
           .select("file_name", F.col("conteudo").alias("cut"), "k", F.xxhash64(begin(power("k"))).alias("head")))
    sizes = F.sequence(F.lit(0), F.floor(F.log2(F.length("conteudo"))).cast("int"))
    whole = (opened.filter("whole").select("file_name", "conteudo", F.explode(sizes).alias("k"))
             .select("file_name", "k", F.xxhash64(begin(power("k"))).alias("head"), begin(power("(k + 1)")).alias("begin"))
             .groupBy("k", "head", "begin").agg(F.min("file_name").alias("one"), F.max("file_name").alias("other")))
    return (cut.join(whole, ["k", "head"])
            .filter(F.col("begin").startswith(F.col("cut"))
                    & ((F.col("one") != F.col("file_name")) | (F.col("other") != F.col("file_name"))))
            .select("file_name").distinct())


def pages_to_refetch(opened: DataFrame, incident_pages: DataFrame) -> DataFrame:
    """``servico, pagina, tentativas, recuperados`` of every page that has no good copy.

    A complaint page is good if one copy is well-formed, or if it was sent again whole under another
    name.  An incident page (``pagina, tentativa, status, corpo``) is good if an attempt succeeded with
    a list of incidents.  Pages without a name or number are left out.
    """
    complaints = (opened.groupBy("file_name")
                  .agg(F.bool_or("whole").alias("good"), F.count(F.lit(1)).alias("tentativas"),
                       F.max(F.size("elements")).cast("bigint").alias("recuperados"))
                  .filter(~F.col("good")).join(_sent_again(opened), "file_name", "left_anti")
                  .select(F.lit("denuncias").alias("servico"), F.col("file_name").alias("pagina"),
                          "tentativas", "recuperados"))
    incidents = F.try_variant_get(F.try_parse_json("corpo"), "$.data", "array<variant>")
    good = (F.col("status") == 200) & incidents.isNotNull()
    failed = (incident_pages.filter(F.col("pagina").isNotNull()).groupBy("pagina")
              .agg(F.bool_or(F.coalesce(good, F.lit(False))).alias("good"),
                   F.count_distinct("tentativa").alias("tentativas")).filter(~F.col("good"))
              .select(F.lit("ocorrencias").alias("servico"), F.col("pagina").cast("string").alias("pagina"),
                      "tentativas", F.lit(0).cast("bigint").alias("recuperados")))
    return complaints.unionByName(failed)


def run_service_pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages to fetch again; the recovered complaints and the unreadable rests are stored."""
    opened = open_complaint_pages(load_list(spark, data_dir, "service_pages", "complaint_xml"))
    path = scratch_path(spark, "service_pages")
    write_table(opened, f"{path}/opened")
    opened = spark.read.schema(opened.schema).parquet(f"{path}/opened")
    write_table(complaints_from_pages(opened.filter(~F.col("whole"))), f"{path}/recovered")
    write_table(cut_off_rests(opened), f"{path}/quarantine")
    return pages_to_refetch(opened, load_list(spark, data_dir, "service_pages", "incident_pages"))
