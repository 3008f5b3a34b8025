"""Product operators against brute-force Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tallyframe.functions.normalize import normalize_id_text
from tallyframe.operators import products as P
from tallyframe.sources.tables import read_table
from tallyframe.streaming.counts import running_totals


def test_near_miss_ids_match_brute_force(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        messages = read_table(spark, folder, "product_messages")
        valid = P.valid_messages(messages).where(F.col("id").isNotNull()).select("id").collect()
        counts = Counter(r.id for r in valid)
        want = {}
        for pid, n in counts.items():
            norm = normalize_id_text(pid)
            if pid not in ("123", "124", "125") and norm in ("123", "124", "125"):
                want[pid] = (norm, n)
        got = {r.id: (r.tracked_id, r.messages) for r in P.near_miss_ids(messages).collect()}
        assert got == want


def test_normalize_rules():
    assert normalize_id_text("１２３") == "123"
    assert normalize_id_text(" 0123 ") == "123"
    assert normalize_id_text("123.000") == "123"
    assert normalize_id_text("000") == "0"
    assert normalize_id_text("12.50") == "12.50"
    assert normalize_id_text("　124") == "124"


def test_running_count_is_parallel_and_exact(spark, sf_small):
    """Many range buckets split each id; the counts must still run 1..n."""
    tracked = P.tracked_messages(read_table(spark, sf_small, "product_messages"))
    rows = P.running_count(tracked, buckets=37).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    for pid, items in by_id.items():
        items.sort(key=lambda r: (r.timestamp, r.partition, r.offset))
        assert [r.running_count for r in items] == list(range(1, len(items) + 1))


def test_report_history_before_and_after(spark):
    """Three built messages (made up for the test) around two report times."""
    rows = [
        (None, b'{"id":"123"}', "products", 0, 1, dt.datetime(2026, 3, 1, 0, 0, 5), 0),
        (None, b'{"id":"123"}', "products", 0, 2, dt.datetime(2026, 3, 1, 0, 0, 6), 0),
        (None, b'{"id":"124"}', "products", 0, 3, dt.datetime(2026, 2, 1), 0),
        (None, b'{"id":"124"}', "products", 0, 3, dt.datetime(2026, 2, 1), 0),
    ]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    out = P.report_history(df, "2026-03-01 00:00:00", "2026-03-01 00:01:00")
    got = {(r.report_at, r.id): r["count"] for r in out.collect()}
    first, second = dt.datetime(2026, 3, 1, 0, 0, 5), dt.datetime(2026, 3, 1, 0, 0, 35)
    assert got[(first, "123")] == 1 and got[(second, "123")] == 2
    assert got[(first, "124")] == 1 and got[(first, "125")] is None
    assert len(got) == 6


def test_spark_normalization_matches_python(spark):
    """Look-alike ids (made up for the test) in many Unicode forms."""
    from tallyframe.functions.normalize import normalized_id

    ids = ["１２３", " 123", "123 ", "0123", "123.0", "123.000", " 124", "125　", "¹²³", "①②③", "⑫3",
           "１２3.０", "12 3", "123.5", "a123", " 123 ", "\u0085124", "𝟏𝟐𝟑", "００", "1́ 23", "124.",
           "124..0", "⒈23", "", "0", "000.00", " 125 ", " 124"]
    rows = spark.createDataFrame([(i,) for i in ids], "id string") \
        .select("id", normalized_id(F.col("id")).alias("n")).collect()
    numbers = {"0", "123", "124", "125"}
    for r in rows:
        want = normalize_id_text(r.id)
        assert (r.n in numbers) == (want in numbers), r.id
        if want in numbers:
            assert r.n == want, r.id


def test_running_count_splits_a_burst_of_one_id(spark):
    """One id with a third of all rows in the same second (made up for the test)."""
    import datetime as dt

    burst = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [("products", p, o, burst, "123") for p in range(3) for o in range(1000)]
    rows += [("products", 9, o, burst + dt.timedelta(minutes=o), str(100 + o % 7)) for o in range(6000)]
    tracked = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, id string")
    out = P.running_count(tracked, buckets=16)
    got = sorted(r.running_count for r in out.where(F.col("id") == "123").collect())
    assert got == list(range(1, 3001))
    per_id = {}
    for r in out.where(F.col("id") != "123").collect():
        per_id.setdefault(r.id, []).append(r.running_count)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_id.values())


def test_running_count_goes_on_from_earlier_totals(spark, sf_small):
    """The totals before a micro-batch reach its messages without a join by id alone."""
    tracked = P.tracked_messages(read_table(spark, sf_small, "product_messages"))
    out = P.running_count(tracked, earlier=spark.createDataFrame([("123", 1000)], "id string, count long"))
    spans = {r.id: (r.low, r.high - r.low + 1 == r.n) for r in out.groupBy("id").agg(
        F.min("running_count").alias("low"), F.max("running_count").alias("high"), F.count("*").alias("n")).collect()}
    assert spans["123"] == (1001, True) and spans["124"] == (1, True)


def test_deduplication_in_a_given_number_of_tasks(spark, sf_small):
    """Rows meet in that many tasks, and no hash table is filled before the shuffle."""
    messages = read_table(spark, sf_small, "product_messages")
    found = P.valid_messages(messages, tasks=5)
    assert found.exceptAll(P.valid_messages(messages)).isEmpty() and found.count() == P.valid_messages(messages).count()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange"):]


def test_only_payloads_that_may_hold_a_tracked_id_are_decoded(spark, monkeypatch):
    """Escaped ids are still found. All payloads are made up for the test."""
    values = ['{"id":"123"}', '{"id": 124}', r'{"id":"\u0031\u0032\u0035"}', '{"id":"x123"}', '{"id":"999"}', '{"id":"12"}', "", None]
    rows = [("t", 0, i, v.encode() if v is not None else None) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary").withColumn(
        "timestamp", F.timestamp_seconds("offset"))
    decoded, decode = [], P.decode_messages
    monkeypatch.setattr(P, "decode_messages", lambda m: decoded.append(m.count()) or decode(m))
    assert {(r.offset, r.id) for r in P.tracked_messages(messages).collect()} == {(0, "123"), (1, "124"), (2, "125")}
    assert {r.id: r["count"] for r in running_totals(messages).collect()} == {"123": 1, "124": 1, "125": 1}
    assert decoded == [4, 4]
    assert {r.id for r in P.tracked_messages(messages, [str(i) for i in range(990, 1010)]).collect()} == {"999"}
