"""Nested complaints checked against a per-complaint pass in plain Python."""

import datetime as dt
import re

import pytest

from pulsecity.plans import complaints as C
from pulsecity.sources.tables import load

WS = "[ \t\n\x0b\f\r]"
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")


def _key(values):
    """Ascending order with NULL before any value, field by field (Spark's struct order)."""
    return tuple((v is not None, v if v is not None else "") for v in values)


def _squish(s):
    return None if s is None else re.sub(f"{WS}+", " ", re.sub(f"^{WS}+|{WS}+$", "", s))


def _wall(text, fmt):
    try:
        return dt.datetime.strptime(text, fmt) if text is not None else None
    except ValueError:
        return None


def _coord(s):
    if s is None:
        return None
    t = re.sub(f"^{WS}+|{WS}+$", "", s)
    return float(t) if NUMBER.fullmatch(t) else None


def _children(rows, col, fields):
    out = set()
    for r in rows:
        for e in r[col] or []:
            if e is None:
                continue
            vals = tuple(e[f] for f in fields)
            if any(v is None or v != "" for v in vals):
                out.add(vals)
    return out


def _by_hand(feed_rows):
    groups = {}
    for r in feed_rows:
        m = re.match(r"(\d{8}_\d{6}_\d{6})", r["file_name"] or "")
        load_t = dt.datetime.strptime(m.group(1), "%Y%m%d_%H%M%S_%f") if m else None
        groups.setdefault(r["id"], []).append(((load_t, _wall(r["data_difusao"], "%d/%m/%Y %H:%M")), r))
    out = {}
    for cid, items in groups.items():
        top = max(_key(v) for v, _ in items)
        kept = [r for v, r in items if _key(v) == top]
        load_t = next(v[0] for v, _ in items if _key(v) == top)
        scalars = ["numero", "data_denuncia", "data_difusao", "imediata", "logradouro_tipo", "logradouro",
                   "numero_logradouro", "bairro", "municipio", "estado", "latitude", "longitude", "relato"]
        s = dict(zip(scalars, max((tuple(r[c] for c in scalars) for r in kept), key=_key)))
        subjects = _children(kept, "assuntos", C.ASSUNTO_FIELDS)
        classes = sorted({(a[0], a[3]) for a in subjects}, key=_key)
        assuntos = tuple((cla, classe, tuple(sorted({(a[1], a[4], a[2] == "S" if a[2] is not None else None)
                                                     for a in subjects if (a[0], a[3]) == (cla, classe)},
                                                    key=_key)))
                         for cla, classe in classes)
        status = sorted({x for r in kept for x in (r["status"] or []) if x is not None and x != ""})
        out[cid] = (
            cid, s["numero"], _wall(s["data_denuncia"], "%d/%m/%Y %H:%M"),
            _wall(s["data_difusao"], "%d/%m/%Y %H:%M"), s["imediata"] == "S",
            tuple(sorted(_children(kept, "orgaos", C.ORGAO_FIELDS), key=_key)), assuntos,
            tuple(sorted(_children(kept, "envolvidos", C.ENVOLVIDO_FIELDS), key=_key)), tuple(status),
            _squish(s["logradouro"]), _squish(s["numero_logradouro"]), _squish(s["bairro"]),
            _squish(s["municipio"]), _squish(s["estado"]), _coord(s["latitude"]), _coord(s["longitude"]),
            s["relato"], load_t)
    return out


def _plain(v):
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_complaints_nested_matches_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    feed = load(spark, data_dir, "complaint_feed")
    got = {r["id_denuncia"]: tuple(_plain(x) for x in r) for r in C.complaints_nested(feed).collect()}
    want = _by_hand(feed.collect())
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    diff = [(i, g, w) for i, (g, w) in enumerate(zip(got[bad[0]], want[bad[0]])) if g != w] if bad else []
    assert not bad, (len(bad), diff)


def _fold(s):
    import unicodedata
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).upper()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_complaint_reports_null_points_outside_the_city(spark, request, which):
    from tests.test_registry import _inside, _rings

    data_dir = request.getfixturevalue(which)
    nested = {r["id_denuncia"]: r for r in C.load_complaints(spark, data_dir).collect()}
    districts = [_rings(r["geometry"]) for r in load(spark, data_dir, "districts").collect()]
    got = {r["id_report_original"]: r for r in
           C.complaint_reports(C.load_complaints(spark, data_dir), load(spark, data_dir, "districts")).collect()}
    assert got.keys() == nested.keys()
    three_hours = dt.timedelta(hours=3)
    for cid, n in nested.items():
        r = got[cid]
        claims_city = n["municipio"] is not None and _fold(n["municipio"].strip(" \t\n\r")) == _fold(C.CITY)
        inside = (n["latitude"] is not None and n["longitude"] is not None
                  and any(_inside(n["longitude"], n["latitude"], rings) for rings in districts))
        if claims_city and not inside:
            assert (r["latitude"], r["longitude"]) == (None, None), cid
        else:
            assert (r["latitude"], r["longitude"]) == (n["latitude"], n["longitude"]), cid
        assert r["id_report"] == "DD" + cid and r["descricao"] == n["relato"]
        assert r["orgaos"] == [o["nome"] for o in n["orgaos"]]
        assert [(t["tipo"], t["subtipo"]) for t in r["tipo_subtipo"]] == \
            [(a["classe"], [x["tipo"] for x in a["tipos"]]) for a in n["assuntos"]]
        if n["data_denuncia"] is not None:
            assert r["data_report"] == n["data_denuncia"] + three_hours
        assert r["updated_at"] == n["loaded_at"] + three_hours


def _part(s):
    if s is None:
        return None
    t = re.sub(f"^{WS}+|{WS}+$", "", s)
    return t if t != "" and t.lower() not in C.ADDRESS_PLACEHOLDERS else None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_addresses_and_keyword_alerts_match_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    feed = load(spark, data_dir, "complaint_feed")
    wide = {r["id_denuncia"]: r for r in C.complaints_wide(feed).collect()}
    got = {r["id_denuncia"]: r for r in C.complaint_addresses(C.complaints_wide(feed)).collect()}
    assert got.keys() == wide.keys()
    for cid, w in wide.items():
        street = _part(w["logradouro"])
        first = " ".join(p for p in (_part(w["logradouro_tipo"]), street) if p) if street else None
        parts = [p for p in (first, _part(w["numero_logradouro"]), _part(w["bairro"]), _part(w["municipio"]),
                             _part(w["estado"])) if p]
        has_xy = w["latitude"] not in (None, 0) and w["longitude"] not in (None, 0)
        want = (", ".join(parts) if parts else None, has_xy, street is not None, street is not None and not has_xy)
        r = got[cid]
        assert (r["endereco"], r["has_coordinates"], r["valid_address"], r["geocodable"]) == want, cid

    cursor = dt.datetime.fromisoformat(C.KEYWORD_CURSOR_LOCAL)
    pattern = re.compile("|".join(C.ALERT_KEYWORDS))
    nested = C.complaints_nested(feed).collect()
    want_ids = {n["id_denuncia"] for n in nested
                if n["loaded_at"] > cursor and n["relato"] is not None and pattern.search(n["relato"].lower())}
    alerts = C.keyword_alerts(C.complaints_nested(feed)).collect()
    assert sorted(r["id_denuncia"] for r in alerts) == sorted(want_ids)
