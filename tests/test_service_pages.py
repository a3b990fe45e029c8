"""Raw service pages: made-up pages that were cut off, sent again or failed."""

import json
import os
from collections import defaultdict

import pytest

from pulsecity.sources import service_pages as P
from pulsecity.sources.tables import load_list

HEAD = b'<?xml version="1.0" encoding="ISO-8859-1"?>\n<denuncias>'


def complaint(i, text="São João"):
    return f'<denuncia id="{i}" numero="{i}.1"><relato>{text} &gt; {i}</relato></denuncia>'.encode("latin-1")


def page(*ids):
    return HEAD + b"".join(map(complaint, ids)) + b"</denuncias>"


COMPLAINT_PAGES = [
    ("whole", page(1, 2)), ("whole", page(1, 2)),
    ("cut", page(3, 4, 5)[:-70]), ("cut", page(3, 4, 5)[:-150]),  # never sent whole
    ("mended", page(6, 7)[:-60]), ("mended", page(6, 7)),  # sent again under its name
    ("moved", page(8, 9)[:-40]), ("moved2", page(8, 9)),  # sent again under another name
    ("tiny", HEAD[:1]), ("empty", b""), ("null", None), (None, page(1)[:-9]),
    ("alone", HEAD + b'<denuncia id="10"/>'), ("other", b"not xml"),
]
INCIDENT_PAGES = [
    (1, 1, 500, None), (1, 2, 200, '{"data": []}'), (2, 1, 500, "error"), (2, 2, 503, '{"data": []}'), (2, 2, 503, None),
    (3, 1, 200, '{"data": {}}'), (4, 1, 200, "[1]"), (5, 1, 200, '{"data": [{"id": "a"'), (None, 1, 500, None),
    (6, 1, None, '{"data": []}'),
]


@pytest.fixture(scope="module")
def opened(spark):
    return P.open_complaint_pages(spark.createDataFrame(COMPLAINT_PAGES, "file_name string, conteudo binary")).cache()


def test_pages_to_refetch(spark, opened):
    incidents = spark.createDataFrame(INCIDENT_PAGES, "pagina bigint, tentativa bigint, status bigint, corpo string")
    got = {tuple(r) for r in P.pages_to_refetch(opened, incidents).collect()}
    assert got == {("denuncias", "cut", 2, 2), ("denuncias", "empty", 1, 0), ("denuncias", "null", 1, 0),
                   ("denuncias", "alone", 1, 1), ("denuncias", "other", 1, 0),
                   ("ocorrencias", "2", 2, 0), ("ocorrencias", "3", 1, 0), ("ocorrencias", "4", 1, 0),
                   ("ocorrencias", "5", 1, 0), ("ocorrencias", "6", 1, 0)}


def test_whole_complaints_of_cut_off_pages_survive_once(opened):
    rows = P.complaints_from_pages(opened).collect()
    assert sorted(int(r["id"]) for r in rows) == [1, 2, 3, 4, 6, 7, 8, 9, 10]
    assert next(r["relato"] for r in rows if r["id"] == "3") == "São João > 3"
    rests = defaultdict(set)
    for r in P.cut_off_rests(opened).collect():
        rests[r["file_name"]].add(bytes(r["rest"]))
    assert rests["cut"] == {complaint(5)[:-58], page(3, 4, 5)[:-150][len(HEAD + complaint(3)):]}


def plain_list(complaints, incidents):
    """The listed pages, from one pass over all pairs of pages."""
    whole = {(r["file_name"], bytes(r["conteudo"])) for r in complaints
             if r["conteudo"] is not None and P.whole_elements(bytes(r["conteudo"]))[0]}
    out = set()
    for name in {r["file_name"] for r in complaints if r["file_name"] is not None}:
        copies = [bytes(r["conteudo"] or b"") for r in complaints if r["file_name"] == name]
        again = any(c and w.startswith(c) and n != name for c in copies for n, w in whole)
        if not again and not any(n == name for n, _ in whole):
            out.add(("denuncias", name, len(copies), max(c.count(b"</denuncia>") for c in copies)))
    def good(r):
        try:
            return r["status"] == 200 and isinstance(json.loads(r["corpo"])["data"], list)
        except (TypeError, ValueError, KeyError):
            return False
    for n in {r["pagina"] for r in incidents if r["pagina"] is not None}:
        tries = [r for r in incidents if r["pagina"] == n]
        if not any(map(good, tries)):
            out.add(("ocorrencias", str(n), len({r["tentativa"] for r in tries if r["tentativa"] is not None}), 0))
    return out


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_received_pages_match_a_plain_pass(spark, size):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], size)
    want = plain_list(load_list(spark, data_dir, "service_pages", "complaint_xml").collect(),
                      load_list(spark, data_dir, "service_pages", "incident_pages").collect())
    got = P.run_service_pages_to_refetch(spark, data_dir)
    assert want and {tuple(r) for r in got.collect()} == want and got.count() == len(want)
