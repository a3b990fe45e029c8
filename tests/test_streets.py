"""Known streets: misspelt addresses made up from a list made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from pulsecity.operators.streets import match_streets
from pulsecity.plans import enrichment as E

SCHEMA = ("id string, logradouro string, bairro string, municipio string, estado string, latitude double, "
          "longitude double, endereco_formatado string")
NAMES = ["Rua das Acácias", "Avenida Getúlio Faria", "Praça São Jorge", "Rua Dona Zulmira", "Estrada do Café",
         "Rua Barão do Rio Claro", "Avenida Marechal Rondó", "Travessa da Conceição"]
DISTRICTS = ["Vila Aurora", "Jardim Ipê", "Morro do Sabiá", "Porto Velho"]


@pytest.fixture(scope="module")
def streets():
    pairs = [(n, d) for n in NAMES for d in DISTRICTS]
    return [(f"s{i:03}", n, d, "Porto Serena", "PS", -22.0 - i / 100, -43.0 - i / 100, f"{n} - {d}, Porto Serena - PS")
            for i, (n, d) in enumerate(pairs)]


def misspelt(r, text):
    """One letter dropped, doubled or changed, in any case, without accents or with more blanks."""
    i = r.choice([i for i in range(4, len(text)) if text[i] != " " and text[i - 1] != " "])
    text = r.choice([text[:i] + text[i + 1:], text[:i] + text[i - 1:], text[:i] + "x" + text[i + 1:]])
    return r.choice([text.upper(), text.lower(), text.replace(" ", "  "), f" {text}\t"])


def test_misspelt_addresses_find_their_street_and_unknown_ones_none(spark, streets):
    r = random.Random(4)
    listed, unlisted = streets[:24], streets[24:]  # the last two names are not in the list
    known = spark.createDataFrame(listed + [("s999", *listed[0][1:5], 0.0, 0.0, "again"),
                                            ("x1", None, "Vila Aurora", "Porto Serena", "PS", 1.0, 1.0, "x"),
                                            ("x2", "Rua A", " ", "Porto Serena", "PS", 1.0, 1.0, "x")], SCHEMA)
    want = {}
    for s in listed * 4:
        number = r.choice(["", f", {r.randrange(3000)}"])
        want[f"{misspelt(r, s[1])}{number}, {misspelt(r, s[2])}, Porto Serena, PS"] = s[5]
    wrong = {f"{s[1]}, 12, {s[2]}, Porto Serena": None for s in unlisted}
    wrong |= {"Rua das Acácias, Bairro Distante, Porto Serena": None, "Rua das Acácias, Vila Aurora, Outra Cidade": None,
              "Rua das Acácias, Porto Serena": None,  # names no district
              "Rua das Acácias": None, ", ,": None, "12, 13": None}
    asked = spark.createDataFrame([(a,) for a in [*want, *wrong, None, ""]], "address string")
    found = {r["address"]: r["latitude"] for r in match_streets(asked.union(asked), "address", known).collect()}
    right = sum(found.get(a) == lat for a, lat in want.items())
    assert right >= 0.95 * len(want)  # recall
    assert right == len(found)  # nothing is put in a wrong place


def test_known_streets_answer_before_the_geocoder(spark, streets):
    class Geocoder:
        def __call__(self, addresses):
            assert all("Acácias" not in a for a in addresses)
            return ['{"latitude": 1.5, "longitude": 2.5, "formatted_address": "far", "state": "XX"}'] * len(addresses)

    df = spark.createDataFrame([("Rua das Acácias, 4, Vila Aurora, Porto Serena",), ("Elsewhere, Nowhere",)], "address string")
    known = spark.createDataFrame(streets, SCHEMA)
    got = {r["address"][:4]: (r["latitude"], r["state"], r["error"])
           for r in E.geocode_addresses(df, "address", Geocoder, streets=known, wait_s=0).collect()}
    assert got == {"Rua ": (-22.0, "PS", None), "Else": (1.5, "XX", None)}
    alone = E.geocode_addresses(df, "address", streets=known).filter(F.col("latitude").isNull()).collect()
    assert [(r["address"], r["error"]) for r in alone] == [("Elsewhere, Nowhere", "unknown street")]
