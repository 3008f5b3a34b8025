"""The live event feed: one event per second for each open session, driven by connects and disconnects.

Open sessions live in the query's checkpointed state: when each opened, whether
it closed, and how many events it was sent. A timer per open session wakes it
when its next second has passed. The clock is event time, the greatest time
seen on the stream, so the same input gives the same events however it is
split into micro-batches, and a restart goes on where the state stands.

While nobody connects or disconnects, the stream has no later time. A live
deployment therefore adds a clock stream, such as ``feeds.rate_ticks``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyframe.operators.sessions import TICKS_PER_CHUNK
from tallyframe.streaming import feeds

SECOND = 1_000_000  # in microseconds, like all times below
STATE = "opened long, closed long, sent long"
DUE = "session_id string, opened long, first long, last long"


def _earliest(known: int | None, rows: pd.Series) -> int | None:
    times = [t for t in (known, rows.min()) if not pd.isna(t)]
    return int(min(times)) if times else None


def due_ticks(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The ticks of one session that have become due, as ranges (first, last).

    Rows come in time order, so the first open and the first close count and
    repeated ones change nothing. Watermarks are whole milliseconds and stay one
    behind the greatest time, so a session without a close is sent all ticks
    up to the watermark and one millisecond.
    """
    opened, closed, sent = state.get if state.exists else (None, None, 0)
    for part in rows:
        opened = _earliest(opened, part["at"][part["event"] == "open"])
        closed = _earliest(closed, part["at"][part["event"] == "close"])
    watermark = state.getCurrentWatermarkMs()
    ranges = []
    if opened is not None:
        until = closed if closed is not None else (watermark + 1) * 1000
        last = max(sent, (until - opened) // SECOND)
        ranges = [(key[0], opened, first, min(first + TICKS_PER_CHUNK - 1, last))
                  for first in range(sent + 1, last + 1, TICKS_PER_CHUNK)]
        sent = last
    state.update((opened, closed, sent))
    if opened is not None and closed is None:
        next_ms = -(-(opened + (sent + 1) * SECOND) // 1000)
        state.setTimeoutTimestamp(max(next_ms - 2, watermark, 1))
    yield pd.DataFrame(ranges, columns=["session_id", "opened", "first", "last"])


def session_ticks(connections: DataFrame, clock: DataFrame | None = None, lateness: str = "1 millisecond") -> DataFrame:
    """One row per second of each open session, as it becomes due: session_id, tick, tick_at.

    ``connections`` (session_id, event, happened_at) is a stream in time order.
    ``clock``, a stream with a column ``tick_at``, keeps time going while it is
    idle. With a clock, rows may come later than its ticks; ``lateness`` says by how much.
    """
    if clock is not None:
        connections = connections.select("session_id", "event", "happened_at").union(clock.select(
            F.lit(None).cast("string"), F.lit("clock"), F.col("tick_at")))
    # The condition names the time, so that Spark can't drop clock rows before they move the watermark.
    rows = (F.col("event") != "clock") | F.col("happened_at").isNull()
    timed = (connections.withWatermark("happened_at", lateness).where(rows)
             .withColumn("at", F.unix_micros("happened_at")))
    due = timed.groupBy("session_id").applyInPandasWithState(
        due_ticks, DUE, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    ticks = due.select("session_id", "opened", F.explode(F.sequence("first", "last")).alias("tick"))
    return ticks.select("session_id", "tick", F.timestamp_micros(
        F.col("opened") + F.col("tick") * F.lit(SECOND)).alias("tick_at"))


def start_session_feed(connections: DataFrame, root: str, clock: DataFrame | None = None,
                       lateness: str = "1 millisecond", trigger: dict | None = None) -> StreamingQuery:
    """Send each open session its events as lines of text below ``root/feed``.

    Event ids derive from session and tick, and each micro-batch is written
    once, so a restart or a replay repeats no event and skips none.
    """
    return feeds.start_event_feed(session_ticks(connections, clock, lateness), root, ["session_id", "tick"], trigger)
