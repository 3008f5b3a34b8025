"""Encoders for outbound records: count changelog records, JSON objects, event stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_count_key(id_col: Column) -> Column:
    """The changelog record key: the product id's UTF-8 bytes."""
    return F.encode(id_col, "UTF-8")


def encode_count_value(count_col: Column) -> Column:
    """The changelog record value: the count as 8 bytes, big-endian two's complement."""
    hex16 = F.lpad(F.hex(count_col.cast("long")), 16, "0")
    return F.unhex(hex16)


def decode_count_key(key_col: Column) -> Column:
    return F.decode(key_col, "UTF-8")


def decode_count_value(value_col: Column) -> Column:
    """Read 8 big-endian bytes as a signed 64-bit integer."""
    return F.conv(F.hex(value_col), 16, -10).cast("long")


def json_object(*cols: Column) -> Column:
    """The columns as one compact JSON object, members in the given order.

    Null values are written as ``null``. Strings escape only the quote, the
    backslash and characters below U+0020 (``\\b \\f \\n \\r \\t``, the
    rest as ``\\u00XX`` with upper-case hex); other characters, non-ASCII
    included, are kept as they are.
    """
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def iso_local_time(ts: Column) -> Column:
    """A timestamp's UTC wall-clock time as ISO text with milliseconds, short forms kept.

    ``yyyy-MM-ddTHH:mm:ss.SSS``, leaving out ``.000`` and then, if the seconds
    are zero, ``:00``: 2024-01-01T00:00, 2024-01-01T00:00:01,
    2024-01-01T00:00:00.005. Works in any session time zone.
    """
    seconds = F.unix_micros(ts) / F.lit(1_000_000).cast("decimal(10,0)")
    wall = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    millis = F.lpad(F.pmod(F.unix_millis(ts), F.lit(1000)).cast("string"), 3, "0")
    full = F.concat(F.translate(F.substring(wall.cast("string"), 1, 19), " ", "T"), F.lit("."), millis)
    no_millis = F.regexp_replace(full, r"\.000$", "")
    return F.regexp_replace(no_millis, r"(T\d\d:\d\d):00$", "$1")


def uuid_text(namespace: Column | str, key: Column) -> Column:
    """A deterministic UUID text (lower-case 8-4-4-4-12 hex) for ``namespace:key``.

    The first 128 bits of SHA-256 of the name, with the version nibble set to
    8 (custom) and the RFC 4122 variant bits, so replays produce the same ids
    and ids of different keys differ.
    """
    ns = F.lit(namespace) if isinstance(namespace, str) else namespace
    h = F.sha2(F.concat_ws(":", ns, key.cast("string")), 256)
    variant = F.lower(F.hex(
        (F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8)))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("8"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
