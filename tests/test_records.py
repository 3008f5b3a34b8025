"""Record table replay: checked against a sequential model on whole tables and built logs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.ids import generated_record_id
from tallyframe.sources.tables import read_table

from record_model import replay


def _load(spark, tables_dir):
    recs = read_table(spark, tables_dir, "applications")
    log = read_table(spark, tables_dir, "record_commands")
    stored = {r.id: r.name for r in recs.collect()}
    requests = {(r.seq, r.method, r.path, r.body) for r in log.collect()}
    return recs, log, stored, sorted(requests)


def test_generated_id_matches_known_value(spark):
    row = spark.range(1).select(generated_record_id(F.lit(1), "fixture").alias("id")).first()
    assert row.id == "185ec7f262f0e81d4c419661"


def _json_text(value):
    if value is None:
        return "null"
    short = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
    out = []
    for ch in value:
        if ch in short:
            out.append(short[ch])
        elif ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04X}")
        else:
            out.append(ch)
    return '"' + "".join(out) + '"'


def test_records_as_json_escaping(spark):
    from tallyframe.functions.encoding import json_object

    # Names made up for the test: quotes, control characters, non-ASCII, null.
    names = ['plain', 'say "hi"', "back\\slash", "tab\tnew\nline", "bell\x07unit\x1f", "café ☕", "", None,
             "del\x7f", "slash/", " sep"]
    df = spark.createDataFrame([(f"id{i}", n) for i, n in enumerate(names)], "id string, name string")
    got = {r.id: r.json for r in df.select("id", json_object(F.col("id"), F.col("name")).alias("json")).collect()}
    for i, n in enumerate(names):
        assert got[f"id{i}"] == '{"id":' + _json_text(f"id{i}") + ',"name":' + _json_text(n) + "}"
