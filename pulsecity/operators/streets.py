"""Find free-text addresses in a list of known streets.

Addresses meet only the streets that share a place and a telling word with them, give or take a letter;
edit distance then decides, so misspelt, padded and unaccented streets are found and no pair of all rows
is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsecity.functions.text import squish, strip_accents

#: The least share of letters that must agree, for streets and for places.
SIMILAR = 0.8
#: The same for the first word, the kind of street; one wrong letter of a short one passes.
SIMILAR_KIND = 0.6
#: A street is looked up by its rarest words.
TELLING_WORDS = 2


def folded(c: Column) -> Column:
    """Upper case without accents, outer blanks and runs of white space."""
    return F.upper(strip_accents(squish(c)))


def similarity(a: Column, b: Column) -> Column:
    """1 for equal texts, less by the share of letters to edit."""
    return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))


def _spellings(word: Column) -> Column:
    """The word and, for longer ones, all ways to leave out a letter: words one edit apart share one."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.when(F.length(word) > 3, F.array_append(shorter, word)).otherwise(F.array(word)))


def known_streets(streets: DataFrame) -> DataFrame:
    """One row per known street with folded ``street``, ``district`` and ``city``, and its first entry.

    ``streets`` has ``id, logradouro, bairro, municipio, estado, latitude, longitude,
    endereco_formatado``; rows without street, district or city are left out.
    """
    key = [folded(F.col(c)).alias(n) for c, n in (("logradouro", "street"), ("bairro", "district"), ("municipio", "city"))]
    entry = F.struct("id", "latitude", "longitude", "endereco_formatado", "estado")
    return (streets.select(*key, entry.alias("entry"))
            .filter((F.col("street") != "") & (F.col("district") != "") & (F.col("city") != ""))
            .groupBy("street", "district", "city").agg(F.min("entry").alias("entry")))


def _street_blocks(known: DataFrame) -> DataFrame:
    """Where each street is looked up: its district, or that one's initial, with a telling word."""
    word = F.explode(F.array_distinct(F.split("street", " "))).alias("word")
    names = known.select("street").distinct().select("street", word)
    rare = names.join(names.groupBy("word").agg(F.count(F.lit(1)).alias("uses")), "word")
    order = Window.partitionBy("street").orderBy("uses", "word")
    telling = (rare.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= TELLING_WORDS)
               .select("street", "word", "nth"))
    place = F.when(F.col("nth") == 1, F.substring("district", 1, 1)).otherwise(F.col("district"))
    return (known.join(telling, "street").select("*", place.alias("place"))
            .select(*known.columns, "place", F.explode(_spellings(F.col("word"))).alias("word")))


def match_streets(addresses: DataFrame, address: str, streets: DataFrame) -> DataFrame:
    """Addresses found in the list: ``(<address>, similarity, latitude, longitude, endereco_formatado, estado)``.

    An address is a street, then its number and places (district, city, state) in any order, parted
    by commas or dashes.  The street must be alike; the district must be named, and every place must be
    the street's district or city, or its state.  Of several such streets the most alike one counts; an
    address that fits several equally well is left out rather than put in the wrong place.
    """
    asked = (addresses.select(F.col(address).alias("asked")).distinct()
             .select("asked", F.transform(F.split(F.col("asked"), r",| - "), folded).alias("_all"))
             .select("asked", F.filter("_all", lambda p: ~p.rlike(r"^[\d\s.-]*\z")).alias("parts"))
             .filter(F.size("parts") > 1)
             .select("asked", squish(F.regexp_replace(F.col("parts")[0], r"\b\d+\b", "")).alias("wanted"),
                     F.slice("parts", 2, 9).alias("places")))
    keys = (asked.select("*", F.explode(F.array_distinct(F.concat("places", F.transform(
        "places", lambda p: F.substring(p, 1, 1))))).alias("place"))
            .select("*", F.explode(F.array_distinct(F.flatten(F.transform(F.split("wanted", " "), _spellings))))
                    .alias("word")))
    kind = lambda c: F.substring_index(c, " ", 1)  # a street and a square of one name are two places
    here = lambda p: similarity(p, F.col("district")) >= SIMILAR
    fits = lambda p: here(p) | (similarity(p, F.col("city")) >= SIMILAR) | (p == F.upper("entry.estado"))
    # Words in common share several spellings, so pairs are made distinct before letters are compared.
    pairs = (keys.join(_street_blocks(known_streets(streets)), ["place", "word"]).drop("place", "word").distinct()
             .withColumn("similarity", similarity(F.col("wanted"), F.col("street")))
             .filter((F.col("similarity") >= SIMILAR)
                     & (similarity(kind("wanted"), kind("street")) >= SIMILAR_KIND)
                     & F.exists("places", here) & F.forall("places", fits)))
    best = (pairs.groupBy("asked", "similarity")
            .agg(F.count(F.lit(1)).alias("streets"), F.min("entry").alias("entry"))
            .groupBy("asked").agg(F.max(F.struct("similarity", "streets", "entry")).alias("best"))
            .filter(F.col("best.streets") == 1))
    return best.select(F.col("asked").alias(address), "best.similarity", "best.entry.latitude", "best.entry.longitude",
                       "best.entry.endereco_formatado", "best.entry.estado")
