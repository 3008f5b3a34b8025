"""Decoding of message payloads, as staged DataFrame transforms.

Each transform adds its result columns in a few projections: the text, then
one JSON parse, then the checks that read the parse. Keeping the parse in its
own column makes Spark run it once per row instead of once per check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.json import (JSON_OPTIONS, one_object, one_value_kind, rare_case,
                                       valid_utf8_text, with_columns_once, wrapped_parse)

# Reasons a product message cannot be decoded, in the order they are tested.
NO_PAYLOAD = "no_payload"
NOT_UTF8 = "not_utf8"
NOT_OBJECT = "not_object"
BAD_ID = "bad_id"


# The inside of a JSON string; possessive, so that long strings need no deep recursion.
_INSIDE = r'[^"\\]*+(?:\\.[^"\\]*+)*+'


def _member(text: Column, member: str) -> Column:
    return F.from_json(text, f"{member} string", JSON_OPTIONS).getField(member)


def _is_structured(text: Column, member: str) -> Column:
    """Whether a member is an object or array, and not a string that begins like one.

    All strings, names too, get an ``s`` in front before the parse.
    """
    return _member(F.regexp_replace(text, f'"({_INSIDE})"', '"s$1"'), f"s{member}").rlike(r"^[\{\[]")


def _literal_number(value: Column, text: Column, member: str) -> Column:
    """The literal text of a numeric member where Spark re-formatted it.

    Spark's JSON reader writes a float read into a string field as a Java
    double (``10000007.0`` becomes ``1.0000007E7``, ``1e400`` becomes
    ``"Infinity"`` with quotes) and an integer as its value (``-0`` becomes
    ``0``). Those rare payloads are parsed again with all numbers in quotes.
    Strings that look like numbers are returned unchanged.
    """
    looks_like_one = value.contains(".") | value.contains("E") | value.contains("I") | (value == "0")
    number = rf'\G((?:[^"0-9-]++|"{_INSIDE}")*+)(-?[0-9][0-9.eE+-]*+)'
    literal = rare_case(text, lambda t: _member(F.regexp_replace(t, number, '$1"$2"'), member))
    reformatted = rare_case(value, lambda v: v.rlike(r'^(-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?|"-?Infinity")$'))
    return F.when(looks_like_one, F.when(reformatted, literal).otherwise(value)).otherwise(value)


def with_product_decoding(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason`` and ``id`` decoded from the binary column ``value``.

    ``reason`` is null for a decodable message: non-empty, valid UTF-8, exactly
    one JSON object, whose member named exactly ``id`` (if any) is a scalar.
    ``id`` is then that member's text: a string's decoded text, nothing
    trimmed; a number's literal text (``123.0`` stays ``"123.0"``); null when
    the member is null or absent. Otherwise ``reason`` names the first failed
    check (no_payload, not_utf8, not_object, bad_id) and ``id`` is null.
    """
    v = F.col(value)
    staged = (
        df.withColumn("_pl_text", valid_utf8_text(v))
        .withColumn("_pl_parse", wrapped_parse(F.col("_pl_text"), "struct<id: string>"))
        .withColumn("_pl_obj", one_object(F.col("_pl_parse"), F.col("_pl_text")))
    )
    text, obj = F.col("_pl_text"), F.col("_pl_obj")
    raw_id = _literal_number(obj.getField("id"), text, "id")
    # A string id may itself start with { or [; only such rare rows are looked into.
    maybe_structured = obj.getField("id").startswith("{") | obj.getField("id").startswith("[")
    structured = F.when(maybe_structured, rare_case(text, lambda t: _is_structured(t, "id"))).otherwise(F.lit(False))
    reason = (
        F.when(v.isNull() | (F.octet_length(v) == 0), F.lit(NO_PAYLOAD))
        .when(text.isNull(), F.lit(NOT_UTF8))
        .when(obj.isNull(), F.lit(NOT_OBJECT))
        .when(F.coalesce(structured, F.lit(False)), F.lit(BAD_ID))
    )
    decoded = with_columns_once(staged, {
        "reason": reason,
        "id": F.when(reason.isNull(), raw_id),
    })
    return decoded.drop("_pl_text", "_pl_parse", "_pl_obj")


def with_payload_kind(df: DataFrame, payload: str = "payload", out: str = "kind") -> DataFrame:
    """Add the kind of a binary frame: empty, invalid_utf8, json_object, json_other or text."""
    p = F.col(payload)
    staged = (
        df.withColumn("_pk_text", valid_utf8_text(p))
        .withColumn("_pk_parse", wrapped_parse(F.col("_pk_text"), "string"))
    )
    kind = one_value_kind(F.col("_pk_parse"), F.col("_pk_text"))
    return with_columns_once(staged, {
        out: F.when(F.octet_length(p) == 0, F.lit("empty"))
        .when(F.col("_pk_text").isNull(), F.lit("invalid_utf8"))
        .when(kind == "object", F.lit("json_object"))
        .when(kind == "other", F.lit("json_other"))
        .otherwise(F.lit("text")),
    }).drop("_pk_text", "_pk_parse")
