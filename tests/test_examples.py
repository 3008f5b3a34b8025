"""Small worked examples with hand-checked results (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tallyframe.functions.encoding import iso_local_time
from tallyframe.operators.products import tracked_report
from tallyframe.sources.tables import read_table_stream
from tallyframe.streaming import counts as C

COMMANDS = [
    (1, "create", None, "gamma", None),
    (2, "create", "a", "alpha2", None),
    (3, "create", "c", None, "no_name"),
    (4, "get", "c", None, None),
    (5, "update", "b", "", None),
    (6, "update", "z", "zeta", None),
    (7, "update", "z", None, "no_name"),
    (8, "delete", "a", None, None),
    (9, "update", "a", "ghost", None),
    (10, "delete", "a", None, None),
    (11, "create", "a", "alpha3", None),
    (12, "get", "a", None, None),
]
# (status, returned name) of each command above, in order.
EXPECTED = [(200, "gamma"), (200, "alpha2"), (400, None), (404, None), (200, ""), (404, None),
            (400, None), (200, None), (404, None), (404, None), (200, "alpha3"), (200, "alpha3")]


def _batch(spark, folder, n, ids):
    rows = [(None, f'{{"id":"{i}"}}'.encode(), "products", 0, n * 100 + k, dt.datetime(2024, 1, 1), 0)
            for k, i in enumerate(ids)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    path = os.path.join(folder, f"batch-{n}")
    df.coalesce(1).write.parquet(path)
    stamp = 1_700_000_000 + n * 10
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def test_count_stream_example(spark):
    work = tempfile.mkdtemp(prefix="tallyframe-example-")
    src, root = os.path.join(work, "topic"), os.path.join(work, "out")

    def run():
        stream = read_table_stream(spark, os.path.join(src, "batch-*"), "product_messages",
                                   max_files_per_trigger=1)
        C.start_count_stream(stream, root, trigger={"availableNow": True}).await_termination()

    _batch(spark, src, 0, ["123", "123", "124", "999"])
    _batch(spark, src, 1, ["999"])
    run()
    _batch(spark, src, 2, ["123"])
    run()  # restarted from the checkpoint
    changelog = {(r.batch_id, r.id): r["count"] for r in C.read_changelog(spark, root).collect()}
    assert changelog == {(0, "123"): 2, (0, "124"): 1, (2, "123"): 3}
    records = spark.read.parquet(os.path.join(root, "product-counts", "batch-000000002/*"))
    assert [(bytes(r.key).hex(), bytes(r.value).hex()) for r in records.collect()] == [
        ("313233", "0000000000000003")]
    report = tracked_report(C.read_current_counts(spark, os.path.join(root, "_checkpoints", "counts")))
    assert sorted(r.line for r in report.collect()) == [
        "Product ID: 123 Count: 3", "Product ID: 124 Count: 1", "Product ID: 125 Count: null"]


def test_event_time_text(spark):
    u = dt.timezone.utc
    times = [dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=u), dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=u),
             dt.datetime(2024, 1, 1, 0, 0, 0, 5000, tzinfo=u), dt.datetime(2024, 1, 1, 0, 0, 1, 120000, tzinfo=u),
             dt.datetime(2024, 1, 1, 0, 0, 7, 179575, tzinfo=u)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = [r.s for r in df.select(iso_local_time(F.col("t")).alias("s")).collect()]
    assert got == ["2024-01-01T00:00", "2024-01-01T00:00:01", "2024-01-01T00:00:00.005",
                   "2024-01-01T00:00:01.120", "2024-01-01T00:00:07.179"]


def test_stamped_message_events(spark, sf_small):
    import json
    import re

    from tallyframe.plans.sessions import stamp_message_events

    rows = stamp_message_events(spark, sf_small).collect()
    ids = [r.event_id for r in rows]
    assert len(set(ids)) == len(ids)
    shape = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
    assert all(shape.fullmatch(i) for i in ids)
    for r in rows:
        t = r.received_at
        text = t.strftime("%Y-%m-%dT%H:%M:%S") + f".{t.microsecond // 1000:03d}"
        text = re.sub(r"\.000$", "", text)
        text = re.sub(r"(T\d\d:\d\d):00$", r"\1", text)
        assert r.event_dt == text
        assert json.loads(r.message) == {"eventId": r.event_id, "eventDt": r.event_dt}
        assert r.message == '{"eventId":"' + r.event_id + '","eventDt":"' + r.event_dt + '"}'
