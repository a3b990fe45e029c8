"""Detect licence notices in texts by ordered signature rules.

Each licence has a word that must occur before its rules, made from templates over its name, are
tried on the text's normalised words.  Where detections overlap, one inside another of a higher
rank, or of the same rank but longer, is dropped.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.sources.tables import load

#: Phrases that always count, whatever contains them: label, the word that must occur, phrase.
PHRASES = (("mit", "mit", "under the mit license"),
           ("apache-2", "apache", "apache license version 2"),
           ("cc-by-nc", "nc", "cc by nc"))
#: A text without any of these words has no notice: every phrase and template needs one of them.
GATE = ("license", "licence", "licensed", "licenced", "spdx", "copyright", "cc", "creative",
        "copyleft", "terms", "released", "distributed", "published", "available", "provided")
#: Label, the word that must occur, and a pattern of the licence's names in normalised words.
LICENSES = (
    ("mit", "mit", "mit|expat"),
    ("apache-1", "apache", "apache(?: software)?(?: version)? 1(?: [01])?"),
    ("apache-2", "apache", "apache(?: software)?(?: version)? 2(?: 0)?"),
    ("gpl-2", "gpl", "(?:gnu )?gpl ?v?(?:ersion )?2(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl ?v?(?:ersion )?3(?: 0)?(?: only| or later)?"),
    ("gpl", "gnu", "gnu general public"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"),
    ("lgpl", "lesser", "gnu (?:lesser|library) general public"),
    ("agpl-3", "agpl", "(?:gnu )?agpl(?: ?v?3(?: 0)?)?"),
    ("agpl-3", "affero", "(?:gnu )?affero general public"),
    ("bsd-2", "bsd", "(?:bsd 2 clause|simplified bsd|2 clause bsd|freebsd)"),
    ("bsd-3", "bsd", "(?:bsd 3 clause|new bsd|modified bsd|revised bsd|3 clause bsd)"),
    ("bsd", "bsd", "bsd"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("mpl-1", "mozilla", "mozilla public(?: license)?(?: version)? 1(?: [01])?"),
    ("mpl-2", "mpl", "mpl(?: version)? 2(?: 0)?"),
    ("mpl-2", "mozilla", "mozilla public"),
    ("epl", "eclipse", "eclipse public"),
    ("epl", "epl", "epl(?: [12] 0)?"),
    ("cddl", "cddl", "cddl(?: 1 [01])?"),
    ("boost", "boost", "boost(?: software)?"),
    ("artistic", "artistic", "(?:perl )?artistic"),
    ("postgresql", "postgresql", "postgresql"),
    ("python", "psf", "(?:python )?psf"),
    ("openssl", "openssl", "openssl"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl", "ofl", "(?:sil )?ofl(?: 1 1)?"),
    ("odbl", "odbl", "odbl(?: 1 0)?"),
    ("eupl", "eupl", "eupl(?: 1 [012])?"),
    ("ms-pl", "pl", "ms pl"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "by", "(?:cc|creative commons) by(?: [1234] [05])?"),
    ("cc-by-sa", "sa", "(?:cc|creative commons) by sa(?: [1234] [05])?"),
    ("cc-by-nd", "nd", "(?:cc|creative commons) by nd(?: [1234] [05])?"),
    ("cc-by-nc", "nc", "(?:cc|creative commons) by nc(?: [1234] [05])?"),
    ("cc-by-nc-sa", "sa", "(?:cc|creative commons) by nc sa(?: [1234] [05])?"),
    ("cc-by-nc-nd", "nd", "(?:cc|creative commons) by nc nd(?: [1234] [05])?"),
    ("cc-by", "attribution", "creative commons attribution(?: [1234] [05])?"),
    ("cc-by-sa", "sharealike", "creative commons attribution sharealike(?: [1234] [05])?"),
    ("cc-by-nc", "noncommercial", "creative commons attribution noncommercial(?: [1234] [05])?"),
)
#: As above, for full names that give their version after the word licence.
VERSIONED = tuple((label, "gnu", f"gnu {name} general public licen[sc]e(?: {short})? (?:version |v ?)?"
                                 f"{version}(?: only| or later)?".replace("  ", " "))
                  for label, name, short, version in (
                      ("gpl-2", "", "gpl", "2(?: 0)?"), ("gpl-3", "", "gpl", "3(?: 0)?"),
                      ("lgpl", "(?:lesser|library)", "lgpl", "(?:2(?: [01])?|3(?: 0)?)"),
                      ("agpl-3", "affero", "agpl", "3(?: 0)?")))
#: How surely a wording states a licence, and the wording around its name, surest first.
TEMPLATES = (
    (1.0, "spdx licen[sc]e identifier (?:{0})"),
    (0.9, "(?:is|are) licen[sc]ed under (?:the |a )?(?:{0})(?: licen[sc]e)?"),
    (0.9, "under the terms of (?:the |a )?(?:{0})(?: licen[sc]e)?"),
    (0.8, "(?:released|distributed|published|available|provided) under (?:the |a )?(?:{0})"
          "(?: licen[sc]e)?"),
    (0.8, "licen[sc]ed under (?:the |a )?(?:{0})(?: licen[sc]e)?"),
    (0.7, "under (?:the |a )?(?:{0}) licen[sc]e"),
    (0.6, "(?:{0}) licen[sc]ed?"),
    (0.5, "licen[sc]e (?:is )?(?:{0})"),
)
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def rules() -> list[tuple[str, str, str, float, bool]]:
    """``(word, pattern, label, rank, always)`` of every rule; patterns match whole words."""
    out = [(word, phrase, label, 0.9, True) for label, word, phrase in PHRASES]
    out += [(word, template.format(names), label, rank, False)
            for label, word, names in LICENSES + VERSIONED for rank, template in TEMPLATES]
    # These names hold the word licence, so they count alone, and outdo the same without a version.
    out += [(word, f"(?:licen[sc]e (?:is )?|under (?:the |a )?)?(?:{names})", label, 0.7, False)
            for label, word, names in VERSIONED]
    return [(w, f"(?<= )(?:{p})(?= )", *rest) for w, p, *rest in out]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(rule: Column) -> Column:
    """Where a rule matches column ``norm``: first and last word, with the rule's own fields."""
    found = F.regexp_extract_all("norm", rule["pattern"], F.lit(0))
    parts = F.split("norm", rule["pattern"])
    steps = F.zip_with(parts, found, lambda a, b: F.struct(
        _spaces(a).alias("skip"), _spaces(b).alias("size"), b.isNotNull().alias("real")))
    # A running sum over what lies between the matches gives each one's first word.
    placed = F.aggregate(
        steps, F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<first:int,last:int>>")
                        .alias("out")),
        lambda s, x: F.struct(
            (s["at"] + x["skip"] + F.coalesce(x["size"], F.lit(0))).alias("at"),
            F.when(x["real"], F.concat(s["out"], F.array(F.struct(
                (s["at"] + x["skip"]).alias("first"),
                (s["at"] + x["skip"] + x["size"]).alias("last"))))).otherwise(s["out"]).alias("out")),
        lambda s: s["out"])
    return F.transform(placed, lambda x: F.struct(
        x["first"].alias("first"), x["last"].alias("last"), rule["label"].alias("label"),
        rule["rank"].alias("rank"), rule["always"].alias("always")))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id>, n_words, found)`` for every row, in one pass without a shuffle.

    ``found`` lists the detections that stand: first and last word, label, rank, and whether it is
    one of the phrases that always count.  A null text has no words.
    """
    table = rules()
    every = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(
        ("word", "pattern", "label", "rank", "always"), r)]) for r in table])
    words = F.array(*[F.lit(w) for w in sorted({r[0] for r in table})])
    low = F.translate(F.coalesce(text_col, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = (docs.select(F.col(id_col), F.filter(F.split(low, _GAP), lambda w: w != "").alias("words"))
            .withColumn("named", F.when(F.arrays_overlap("words", F.array(*map(F.lit, GATE))),
                                        F.array_intersect("words", words)))
            .withColumn("norm", F.when(F.size("named") > 0, F.concat(
                F.lit(" "), F.array_join("words", " "), F.lit(" ")))))
    none = F.array().cast("array<struct<first:int,last:int,label:string,rank:double,always:boolean>>")
    tried = F.filter(every, lambda r: F.array_contains("named", r["word"]))
    rows = rows.withColumn("all", F.when(F.col("norm").isNotNull(), F.flatten(
        F.transform(tried, _places))).otherwise(none))

    def outdone(x: Column) -> Column:
        return F.exists("all", lambda y: (y["first"] <= x["first"]) & (y["last"] >= x["last"]) & (
            (y["rank"] > x["rank"])
            | ((y["rank"] == x["rank"]) & (y["last"] - y["first"] > x["last"] - x["first"]))))

    return rows.select(id_col, F.size("words").cast("bigint").alias("n_words"),
                       F.filter("all", lambda x: x["always"] | ~outdone(x)).alias("found"))


def run_find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, and where the phrases that always count stand."""
    base = F.filter("found", lambda x: x["always"])

    def labels(found: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{found}.label"))), ",")

    out = find_licenses(load(spark, data_dir, "documents")).withColumn("base", base)
    return out.select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first").cast("bigint").alias("first_word"),
        F.array_max("base.first").cast("bigint").alias("last_word"),
        labels("base").alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(F.array_max("found.rank"), F.lit(0.0)).alias("score"))
