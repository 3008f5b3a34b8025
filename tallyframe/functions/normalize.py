"""Normalization of product ids that look like a tracked id but do not equal it.

An id is normalized by Unicode NFKC (full-width digits become ASCII), white
space trimmed at both ends, and, when the rest is digits with an optional
fraction of only zeros, that fraction and leading zeros dropped (one digit
kept).

The jobs only need the normalized form of ids that could equal a tracked id,
an ASCII number. NFKC of a string is all ASCII exactly when NFKC of each of
its characters is (composition never yields an ASCII character), and then it
is the concatenation of the characters' forms. So a per-character table,
derived from ``unicodedata`` when the module loads, gives the same answer as
NFKC on the whole id: characters whose NFKC form is made of ASCII digits,
dots and white space are replaced by it, and every other character is left
as it is (such an id cannot equal a tracked id). It runs as Spark
expressions, with no Python on the executors.
"""

from __future__ import annotations

import re
import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = re.compile(r"([0-9]+)(?:\.0+)?")
_ASCII_TARGET = set("0123456789. \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f")


def normalize_id_text(value: str | None) -> str | None:
    """Normalize one id in plain Python: NFKC, strip, number form."""
    if value is None:
        return None
    text = unicodedata.normalize("NFKC", value).strip()
    match = _NUMBER.fullmatch(text)
    if match:
        return match.group(1).lstrip("0") or "0"
    return text


def _character_tables() -> tuple[str, str, dict[str, str], str]:
    """(single sources, single targets, multi-character map, white space to trim)."""
    single_from, single_to, multi, spaces = [], [], {}, []
    for code in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= code <= 0xDFFF:
            continue
        char = chr(code)
        form = unicodedata.normalize("NFKC", char)
        if form != char and form and set(form) <= _ASCII_TARGET:
            if len(form) == 1:
                single_from.append(char)
                single_to.append(form)
            else:
                multi[char] = form
        elif form == char and char.isspace():
            spaces.append(char)
    ascii_spaces = "".join(c for c in map(chr, range(0x80)) if c.isspace())
    return "".join(single_from), "".join(single_to), multi, ascii_spaces + "".join(spaces)


_SINGLE_FROM, _SINGLE_TO, _MULTI, _TRIM = _character_tables()


def _number_form(text: Column) -> Column:
    digits = F.regexp_extract(text, r"^([0-9]+)(\.0+)?$", 1)
    stripped = F.regexp_replace(digits, r"^0+", "")
    return F.when(digits == "", text).otherwise(
        F.when(stripped == "", F.lit("0")).otherwise(stripped))


def normalized_id(col: Column) -> Column:
    """The normalized id, exact whenever the result is an ASCII number."""
    wide = F.translate(col, _SINGLE_FROM, _SINGLE_TO)
    for char, form in _MULTI.items():
        wide = F.replace(wide, F.lit(char), F.lit(form))
    ascii_only = col.rlike(r"^[\x00-\x7f]*$")
    mapped = F.when(ascii_only, col).otherwise(wide)
    return _number_form(F.trim(mapped, F.lit(_TRIM)))


def with_normalized_id(df: DataFrame, id_col: str = "id", out: str = "normalized") -> DataFrame:
    """Add the normalized form of ``id_col``."""
    return df.withColumn(out, normalized_id(F.col(id_col)))
