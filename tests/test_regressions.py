"""Cases that once gave wrong results; the payloads are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.encoding import iso_local_time
from tallyframe.functions.payloads import with_product_decoding
from tallyframe.operators.sessions import session_ticks
from tallyframe.sources import versioned
from tallyframe.sources.tables import read_table
from tallyframe.streaming import counts
from tallyframe.operators import products as P
from tallyframe.operators import sketches
from tallyframe.plans import products


def test_ids_of_repeated_nested_and_huge_members(spark):
    cases = {
        '{"id":{"a":1,"a":2}}': (None, "bad_id"),
        '{"parent":{"id":123.00},"id":123.0}': ("123.0", None),
        '{"meta":{"id":-0},"id":"0"}': ("0", None),
        '{"id":1e400}': ("1e400", None),
        '{"id":-0}': ("-0", None),
        '{"id":"{x","a":1,"a":2}': ("{x", None),
        '{"id":[1]}': (None, "bad_id"),
        '{"id":' + '{"a":' * 40 + "1" + "}" * 40 + "}": (None, "bad_id"),
        '{"id":' + "[" * 13 + "]" * 13 + "}": (None, "bad_id"),
        '{"id":1.50,"a":{"id":2.50,"b":' + "[" * 40 + "]" * 40 + "}}": ("1.50", None),
        '{"id":{"a":1},"id":"{x"}': ("{x", None),
        '{"n":[-1,2e5],"t":"\\"3,\\\\","id":-1.0e+2}': ("-1.0e+2", None),
    }
    df = spark.createDataFrame([(k.encode(),) for k in cases], "value binary")
    got = {bytes(r.value).decode(): (r.id, r.reason) for r in with_product_decoding(df).collect()}
    assert got == cases


def test_long_numbers_and_deep_nesting_are_valid(spark):
    texts = ['{"id":' + "7" * 1500 + "}", '{"id":"1","x":' + "7" * 1500 + "}", '{"id":"1","x":' + "[" * 1200 + "]" * 1200 + "}"]
    df = spark.createDataFrame([(t.encode(),) for t in texts], "value binary")
    assert [(r.id, r.reason) for r in with_product_decoding(df).collect()] == [("7" * 1500, None), ("1", None), ("1", None)]


def test_number_ids_beside_very_long_strings(spark):
    long = "x" * 200_000 + '\\n' * 200_000 + "1 " * 100_000
    df = spark.createDataFrame([(f'{{"id":{i},"text":"{long}"}}'.encode(),) for i in ("123.0", "0", '"{"')], "value binary")
    assert {(r.id, r.reason) for r in with_product_decoding(df).collect()} == {("123.0", None), ("0", None), ("{", None)}


def test_event_time_is_utc_in_any_session_zone(spark):
    times = [dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.timezone.utc), dt.datetime(2026, 11, 1, 6, 30, tzinfo=dt.timezone.utc)]
    micros = [(int(t.timestamp()) * 1_000_000,) for t in times]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(micros, "us long").select("us", iso_local_time(F.timestamp_micros("us")).alias("t"))
        assert [r.t for r in df.orderBy("us").collect()] == ["2026-03-08T02:30", "2026-11-01T06:30"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_running_count_without_exchange_reuse(spark):
    rows = spark.range(200_000).select(
        F.lit("products").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_millis(F.col("id") * 7).alias("timestamp"), (F.col("id") % 3).cast("string").alias("id"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        wrong = P.running_count(rows).where("running_count != offset div 3 + 1").count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert wrong == 0


def test_quarantine_of_a_clean_topic_is_empty(spark, sf_small, tmp_path):
    topic = spark.read.parquet(f"{sf_small}/product_messages.parquet").limit(5)
    topic.withColumn("value", F.lit(b'{"id":"1"}')).write.parquet(str(tmp_path / "product_messages.parquet"))
    assert products.quarantine_products(spark, str(tmp_path)).count() == 0


def test_heavy_hitters_refuse_fractions_they_cannot_find(spark):
    with pytest.raises(ValueError):
        sketches.heavy_hitters(spark.createDataFrame([("a",)], "id string"), fraction=1e-5)


def test_ticks_of_long_sessions_are_made_by_several_tasks(spark):
    """Sessions of a week each (made up for the test)."""
    sessions = spark.range(2).select(F.col("id").cast("string").alias("session_id"), F.timestamp_seconds(F.lit(0)).alias("opened_at"),
                                     F.timestamp_seconds(F.lit(604_800)).alias("closed_at"))
    parts = session_ticks(sessions).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 2 * 604_800 and max(r["count"] for r in parts) < 604_800


def test_backfilled_ids_are_marked_apart_from_their_messages(spark, sf_small, tmp_path):
    """No join by id brings a frequent id's messages into one task: each id has one row without a key."""
    counts.backfill_counts(read_table(spark, sf_small, "product_messages"), ["123", "never seen"], str(tmp_path))
    rows = versioned.read_version(spark, f"{tmp_path}/backfill").groupBy("id").agg(F.count_if(F.col("offset").isNull()).alias("marks"))
    assert {r.id: r.marks for r in rows.collect()} == {"123": 1, "never seen": 1}
