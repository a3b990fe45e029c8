"""Column text helpers on small rows built here (the account names are made up)."""

from pulsecity.functions.text import account_name, squish, strip_accents


def test_account_names_from_handles_and_urls(spark):
    rows = [("@canal_rio",), ("canal_rio",), ("https://t.me/canal_rio",), ("https://x.com/outro/",),
            ("  @espacos  ",), ("",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(account_name(df["v"])).collect()]
    assert got == ["canal_rio", "canal_rio", "canal_rio", "outro", "espacos", None, None]


def test_fold_and_squish(spark):
    df = spark.createDataFrame([("  São\tJoão  da\n Barra ",)], "v string")
    assert df.select(strip_accents(squish(df["v"]))).first()[0] == "Sao Joao da Barra"
