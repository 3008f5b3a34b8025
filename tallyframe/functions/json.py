"""Strict JSON checks built from Spark's JSON reader.

Spark's ``from_json`` stops after the first complete JSON value and ignores
whatever follows, so it cannot tell ``{"id":1}`` from ``{"id":1} trailing``.
These helpers parse ``[<text>]`` instead: any text after the value then sits
inside the array and breaks the parse, unless it starts with ``]``. Text that
could close the array early is re-checked with a second parse of
``{"v":<text>}``, which breaks on a stray ``]``. The second parse runs only
for rows whose text contains ``}`` or a value followed by ``]``, which are
rare, so the common path parses each payload once.

Strict means RFC 8259: double-quoted strings only, no NaN or Infinity, no
unquoted control characters, no leading zeros, white space (space, tab, line
feed, carriage return) allowed around the value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    # Spark's reader rejects long numbers and deep nesting by default; a payload's size is the only limit here.
    "maxNumLen": "2147483647",
    "maxNestingDepth": "100000",
}

_JSON_SPACE = " \t\n\r"


def rare_case(value: Column, check: Callable[[Column], Column]) -> Column:
    """``check(value)``, kept out of the code that Spark generates for all rows.

    For branches that few rows take: generated code of many branches grows too
    large for the JVM to compile, which slows down every row.
    """
    return F.transform(F.array(value), lambda v: check(v))[0]


def _rtrim_json_space(text: Column) -> Column:
    return F.rtrim(text, F.lit(_JSON_SPACE))


def _ltrim_json_space(text: Column) -> Column:
    return F.ltrim(text, F.lit(_JSON_SPACE))


def _no_stray_close(text: Column, value_end: str) -> Column:
    """True unless ``text`` may end its first value early with a stray ``]``.

    ``value_end`` is a regex class of the characters the first value can end
    with. Called only where the ``[<text>]`` parse succeeded with one element;
    the re-check parses ``{"v":<text>}`` with a corrupt-record column.
    """
    suspect = text.contains("]") & text.rlike(value_end + r"[ \t\n\r]*\]")
    strict = rare_case(text, lambda t: F.from_json(
        F.concat(F.lit('{"v":'), t, F.lit("}")),
        "v string, _bad string",
        {**JSON_OPTIONS, "columnNameOfCorruptRecord": "_bad"},
    ).getField("_bad").isNull())
    return F.when(suspect, strict).otherwise(F.lit(True))


def wrapped_parse(text: Column, element_ddl: str) -> Column:
    """Parse ``[<text>]`` as ``array<element_ddl>``: step one of the strict checks.

    Keep the result in its own column (``withColumn``) so that the parse runs
    once per row; the checks below read that column several times.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{element_ddl}>", JSON_OPTIONS)


def one_object(wrapped: Column, text: Column) -> Column:
    """The parsed object when ``text`` is exactly one JSON object, else null.

    ``wrapped`` is ``wrapped_parse(text, "struct<...>")``. A string field of
    the struct receives a string's decoded text, a number's literal text, or
    an object's or array's JSON text.
    """
    first = F.get(wrapped, 0)
    ok = (
        (F.size(wrapped) == 1)
        & first.isNotNull()
        & _rtrim_json_space(text).endswith("}")
        & _no_stray_close(text, r"\}")
    )
    return F.when(ok, first)


def one_value_kind(wrapped: Column, text: Column) -> Column:
    """``"object"`` or ``"other"`` when ``text`` is exactly one JSON value, else null.

    ``wrapped`` is ``wrapped_parse(text, "string")``. Other values are arrays,
    strings, numbers, true, false and null.
    """
    one_value = (F.size(wrapped) == 1) & _no_stray_close(text, r"[\]}\"0-9el]")
    opens_object = _ltrim_json_space(text).startswith("{")
    return F.when(one_value, F.when(opens_object, F.lit("object")).otherwise(F.lit("other")))


def valid_utf8_text(payload: Column) -> Column:
    """Binary payload as text, or null when its bytes are not valid UTF-8."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def lenient_utf8_text(payload: Column) -> Column:
    """Binary payload as text, each ill-formed byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def with_columns_once(df, columns: dict[str, Column]):
    """Add ``columns`` so that each is computed exactly once per row.

    Spark pushes a filter below the projection that defines the columns it
    tests, by substituting their expressions; with nested parse results that
    copies the parse into every reference. Producing the columns through a
    one-row generator stops that: filters on them stay above it.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
