"""Text cleaning expressions that stay inside Spark's generated code."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim() removes spaces only; these patterns cover tabs and line breaks too.
_EDGE_WS = r"^\s+|\s+$"
_RUN_WS = r"\s+"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, _EDGE_WS, "")


def squish(c: Column) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.regexp_replace(trim_ws(c), _RUN_WS, " ")


def strip_all_ws(c: Column) -> Column:
    """Remove every white-space character."""
    return F.regexp_replace(c, _RUN_WS, "")


def blank_to_null(c: Column) -> Column:
    """NULL for NULL, empty or all-white-space text, else the text unchanged."""
    return F.when(trim_ws(c) == "", F.lit(None).cast("string")).otherwise(c)


def _accent_table() -> tuple[str, str, str]:
    """Characters to fold, their bases, and combining marks to delete.

    Built from Unicode decomposition over the Latin blocks (U+00C0 to U+024F and
    U+1E00 to U+1EFF): a letter whose canonical decomposition is one base letter plus
    combining marks maps to that base letter.  Combining marks U+0300 to U+036F are
    deleted, which also folds text that is already decomposed.
    """
    src, dst = [], []
    for cp in list(range(0xC0, 0x250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = "".join(x for x in unicodedata.normalize("NFD", ch)
                       if not unicodedata.combining(x))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    marks = "".join(chr(cp) for cp in range(0x300, 0x370))
    return "".join(src), "".join(dst), marks


_SRC, _DST, _MARKS = _accent_table()


def strip_accents(c: Column) -> Column:
    """Decompose and drop combining marks ('SÃO' -> 'SAO') with one translate()."""
    return F.translate(c, _SRC + _MARKS, _DST)


def rx_escape(text: str) -> str:
    """Escape a literal for a Java regular expression."""
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/-" else ch for ch in text)


def account_name(c: Column) -> Column:
    """The account name in an ``@name``, ``name`` or profile-URL form (the last path part).

    ``'@canal'``, ``'canal'`` and ``'https://t.me/canal'`` all give ``'canal'``; blank
    text gives NULL.  Distinct names of a column are ``df.select(account_name(c)).distinct()``.
    """
    name = trim_ws(F.regexp_extract(F.regexp_replace(trim_ws(c), "^@", ""), "([^/]+)/*$", 1))
    return F.when(name != "", name)
