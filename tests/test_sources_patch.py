"""Paged fetches, complaint XML and update-only merges over small rows built here.

The page bodies, XML exports and geocoder answers are made up for the test.
"""

import json

from pyspark.sql import functions as F
from pulsecity.sources.pages import PAGE_NOT_A_LIST, fetch_pages
from pulsecity.sources.xml import read_complaint_xml

RECORD = "id string, n bigint, at timestamp"


class Pages:
    """Page 1 fails once, page 2 always fails, page 3 is empty, page 4 is not JSON."""

    def __init__(self):
        self.asked = set()

    def __call__(self, requests):
        out = []
        for r in requests:
            p = int(r)
            if p == 1 and p not in self.asked:
                self.asked.add(p)
                raise ConnectionError("timed out")
            if p == 2:
                raise ConnectionError("refused")
            if p == 3:
                out.append("[]")
            elif p == 4:
                out.append("<html>busy</html>")
            else:
                out.append(json.dumps([{"id": f"{p}-{i}", "n": i, "at": "2024-01-02T03:04:05.123456Z"}
                                       for i in range(p + 1)]))
        return out


def test_fetch_pages_keeps_records_and_error_rows(spark):
    requests = spark.range(6).select(F.col("id").alias("page"))
    out = fetch_pages(requests, "page", F.col("page").cast("string"), Pages, spark.createDataFrame([], RECORD).schema,
                      parallelism=3, retries=2, wait_s=0.0)
    assert out.columns == ["page", "attempts", "error", "id", "n", "at"]
    rows = out.collect()
    good = sorted(r["id"] for r in rows if r["error"] is None)
    assert good == sorted([f"{p}-{i}" for p in (0, 1, 5) for i in range(p + 1)])
    by_page = {}
    for r in rows:
        by_page.setdefault(r["page"], []).append(r)
    assert {r["attempts"] for r in by_page[1]} == {2}
    assert len(by_page[2]) == 1 and "refused" in by_page[2][0]["error"] and by_page[2][0]["id"] is None
    assert 3 not in by_page
    assert [r["error"] for r in by_page[4]] == [PAGE_NOT_A_LIST]
    assert str(by_page[0][0]["at"]) == "2024-01-02 03:04:05.123456"


XML = """<?xml version="1.0" encoding="ISO-8859-1"?>
<denuncias>
  <denuncia numero="7.2024" id="0070" parentNumero="" parentId="" dataDenuncia="02/01/2024 10:30"
            dataDifusao="02/01/2024 11:00" imediata="S">
    <orgaos><orgao id="1" nome="Polícia Militar" tipo="PM"/><orgao id="2" nome="Guarda" tipo="GM"/></orgaos>
    <xptos/>
    <assuntos><assunto cla_cd="30" tpa_cd="302" ass_principal="S"><classe> Armas </classe><tipo>Disparo</tipo></assunto></assuntos>
    <endereco><endereco>x</endereco><den_logr_tp> Rua </den_logr_tp><den_logr_ds>das Flores</den_logr_ds>
      <den_logr_num>12</den_logr_num><den_logr_cmpl/><bairro>Centro</bairro><den_logr_subbairro/>
      <den_logr_cep>20000-000</den_logr_cep><den_loc_ref/><municipio>Cidade</municipio><estado>PS</estado></endereco>
    <gps><lat>-22.9</lat><long>-43.2</long></gps>
    <envolvidos><envolvido env_cd="1"><dados><nome>João</nome><vulgo/><sexo>M</sexo><idade>30</idade></dados>
      <caracteristicas><pele/><estatura>alta</estatura><porte/><cabelos/><olhos/><outras/></caracteristicas></envolvido></envolvidos>
    <relato>Disparos ouvidos às 10h.</relato>
    <resultados><status>Recebida</status><status>Difundida</status></resultados>
  </denuncia>
  <denuncia numero="8.2024" id="0080" dataDenuncia="03/01/2024 08:00" dataDifusao="03/01/2024 09:00" imediata="N">
    <relato>Sem endereço.</relato>
  </denuncia>
</denuncias>
"""


def test_read_complaint_xml(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "20240103_090000_123456_denuncias.xml").write_bytes(XML.encode("iso-8859-1"))
    rows = {r["id"]: r for r in read_complaint_xml(spark, str(folder)).collect()}
    a, b = rows["0070"], rows["0080"]
    assert a["numero"] == "7.2024" and a["imediata"] == "S" and a["parent_id"] == ""
    assert [o.asDict() for o in a["orgaos"]] == [{"id": "1", "nome": "Polícia Militar", "tipo": "PM"},
                                                {"id": "2", "nome": "Guarda", "tipo": "GM"}]
    assert [x.asDict() for x in a["xptos"]] == [{"id": "", "nome": ""}]
    assert a["assuntos"][0].asDict() == {"cla_cd": "30", "tpa_cd": "302", "ass_principal": "S",
                                         "classe": "Armas", "tipo": "Disparo"}
    assert (a["logradouro_tipo"], a["logradouro"], a["numero_logradouro"], a["complemento"]) == \
        ("Rua", "das Flores", "12", "")
    assert (a["latitude"], a["longitude"]) == ("-22.9", "-43.2")
    assert a["envolvidos"][0]["nome"] == "João" and a["envolvidos"][0]["estatura"] == "alta"
    assert a["status"] == ["Recebida", "Difundida"] and a["relato"] == "Disparos ouvidos às 10h."
    assert a["file_name"] == "20240103_090000_123456_denuncias.xml"
    assert b["parent_id"] == "" and b["orgaos"][0]["id"] == "" and len(b["orgaos"]) == 1
    assert b["status"] == [""] and b["latitude"] == "" and b["bairro"] == ""
    assert b["envolvidos"][0]["env_cd"] == "" and len(b["envolvidos"]) == 1


def test_bundled_exports_keep_the_export_of_each_complaint(spark, tmp_path):
    # A made-up bundle of two exports.
    (tmp_path / "bundle.xml").write_bytes(
        b'<denuncias><denuncia id="1" arquivo="20240103_090000_123456_a.csv"><relato>x</relato></denuncia>'
        b'<denuncia id="2" arquivo="20240104_090000_123456_b.csv"><relato>y</relato></denuncia></denuncias>')
    got = {r["id"]: r["file_name"] for r in read_complaint_xml(spark, str(tmp_path)).collect()}
    assert got == {"1": "20240103_090000_123456_a.csv", "2": "20240104_090000_123456_b.csv"}
