"""Camera lists, social messages, complaint history and the texts made from them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsecity.plans import cameras as K
from pulsecity.plans import complaints as C
from pulsecity.plans import incidents as I
from pulsecity.plans import social as S
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lists_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    own = K.run_video_cameras(spark, data_dir).filter(F.col("sistema") == "vms")
    assert own.count() > 0
    assert_same(own, K.VIDEO_CAMERAS_SQL, data_dir)
    assert_same(S.run_social_messages(spark, data_dir), S.SOCIAL_MESSAGES_SQL, data_dir)


def test_lane_labels_with_missing_parts(spark):
    day = dt.datetime(2024, 1, 1)
    # Labels made up for the test.
    rows = [("1", "P 01 - Praça | rua  são joão | SENTIDO centro | FAIXA 1", "exit", day),
            ("1", "OLD - Praça", "exit", dt.datetime(2023, 1, 1)),
            ("2", "P02", None, day), ("3", " | | sentido x", "Internal", day), ("4", None, "ENTRANCE", None),
            ("5", "LPR-POC - x", "Exit", day)]
    lanes = spark.createDataFrame(rows, "lane_code string, capture_place_description string, direction string, "
                                        "created_at timestamp")
    lanes = lanes.withColumns({"status": F.lit(True), "latitude": F.lit(0.5), "longitude": F.lit(0.5)})
    districts = spark.createDataFrame([("Um", "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))")], "nome string, geometry string")
    got = {r.id_camera: (r.codigo_ponto_coleta, r.nome, r.local, r.sentido, r.direcao, r.district)
           for r in K.lpr_lanes_clean(lanes, districts).collect()}
    assert got == {"1": ("P01", "P 01 - Praça", "RUA SAO JOAO", "CENTRO", "SAÍDA", "Um"),
                   "2": ("P02", "P02", None, None, None, "Um"),
                   "3": (None, None, None, None, "INTERNA", "Um"),
                   "4": (None, None, None, None, "ENTRADA", "Um")}


def test_full_load_prefers_the_live_feed(spark, sf001):
    full = C.run_complaints_full(spark, sf001)
    live = {r.id_denuncia for r in C.load_complaints(spark, sf001).select("id_denuncia").collect()}
    rows = full.select("id_denuncia", "fonte", "orgaos", "assuntos").collect()
    assert len(rows) == len({r.id_denuncia for r in rows})
    assert {r.id_denuncia for r in rows if r.fonte == "api"} == live
    old = [r for r in rows if r.fonte == "historico"]
    assert old and any(r.orgaos for r in old) and any(r.assuntos for r in old)


def test_historical_complaint(spark):
    at = dt.datetime
    # A complaint made up for the test, exported twice.
    history = spark.createDataFrame(
        [("7", "55", at(2023, 5, 6), at(2023, 5, 7), " porto serena ", "nan", "-43.5", " novo "),
         ("7", "55", at(2023, 5, 6), at(2023, 5, 6), "Porto Serena", "1", "1", "velho"),
         ("8", "56", at(2023, 5, 6), at(2023, 5, 7), "Outra", "1", "1", "x")],
        "den_cd string, den_numero string, den_dt_rec timestamp_ntz, den_dt_alt timestamp_ntz, den_logr_mun string, "
        "den_gps_lat string, den_gps_long string, den_texto string")
    agencies = spark.createDataFrame([("7", "1", "1"), ("7", "1", "1"), ("7", "9", None)],
                                     "dex_den_cd string, dex_ext_cd string, dex_dit_cd string")
    subjects = spark.createDataFrame([("7", "20", "201", "1"), ("7", "20", "202", "0"), ("7", "20", "201", "1")],
                                     "ass_den_cd string, ass_cla_cd string, ass_tpa_cd string, ass_principal string")
    codes = spark.createDataFrame([("1", "orgao", " PM "), ("20", "classe", "Drogas"), ("201", "tipo", "Venda")],
                                  "codigo string, lista string, descricao string")
    row, = C.historical_complaints(history, agencies, subjects, codes).collect()
    assert (row.numero_denuncia, row.latitude, row.longitude, row.relato) == ("55.5.2023", None, -43.5, "novo")
    assert [tuple(o) for o in row.orgaos] == [("1", "PM", "OPERACIONAL"), ("9", None, None)]
    subject, = row.assuntos
    assert (subject.id_classe, subject.classe) == ("20", "Drogas")
    assert [tuple(t) for t in subject.tipos] == [("201", "Venda", True), ("202", None, False)]


def test_sheet_cells_are_text_and_exported_once(spark, sf001, tmp_path):
    path = str(tmp_path / "sheet")
    first = C.run_complaint_sheet_rows(spark, sf001, path)
    n = first.count()
    assert C.run_complaint_sheet_rows(spark, sf001, path).count() == n
    nested = {r.id_denuncia: r for r in C.load_complaints(spark, sf001).collect()}
    text = lambda v: "" if v is None else str(v)
    for r in first.collect():
        src = nested[r.id_denuncia]
        assert None not in tuple(r)
        assert r.data_denuncia == text(src.data_denuncia)
        assert (float(r.latitude) if r.latitude else None) == src.latitude
        agencies = {" - ".join(o) for o in src.orgaos if None not in tuple(o)}
        assert r.orgaos == ",\n".join(sorted(agencies))
        assert r.assuntos == ",\n".join(sorted({a.classe for a in src.assuntos if a.classe is not None}))


def test_small_coordinates_are_written_without_exponent(spark):
    row = spark.range(1).select(C._plain_number(F.lit(0.0001)).alias("a"), C._plain_number(F.lit(-43.5)).alias("b"))
    assert tuple(row.first()) == ("0.0001", "-43.5")


def test_incident_messages_leave_out_empty_lines(spark, sf001, tmp_path):
    path = str(tmp_path / "outbox")
    got = {r.id_ocorrencia: r for r in I.run_incident_alert_messages(spark, sf001, path).collect()}
    alerts = {r.id_ocorrencia: r for r in I.run_incident_alerts(spark, sf001).collect()}
    nested = {r.id_ocorrencia: r for r in I.load_incidents(spark, sf001).collect()}
    assert got.keys() == alerts.keys() and got
    for key, r in got.items():
        lines = r.mensagem.split("\n")
        assert r.canal == alerts[key].canal and lines[0] == f"Atraso: {alerts[key].atraso}"
        assert sum(x.startswith("Câmera: ") for x in lines) == len(alerts[key].cameras)
        people = [", ".join(str(x) for x in (v.situacao, v.genero, v.idade) if x is not None)
                  for v in nested[key].vitimas]
        assert [x for x in lines if x.startswith("Vítima: ")] == [f"Vítima: {p}" for p in people if p]
        assert ("Motivos secundários: " in r.mensagem) == bool(nested[key].motivos_complementares)
    assert I.run_incident_alert_messages(spark, sf001, path).count() == len(got)
