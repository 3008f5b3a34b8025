"""Silent clients: stretches in which an open session sends none of the messages due each second.

Each session's state holds its open, its close and its messages, merged into
stretches without a long gap. Merging gives the same stretches in any order,
so connections and messages may arrive apart, late, or repeated. Silences are
the gaps between stretches within the open time. The clock is the greatest
time seen on either stream; a timer reports a silence while it still lasts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyframe.sources import versioned

MAX_GAP = 1.5  # seconds
# All times in the state are microseconds; ``clock`` is the time up to which silences were reported.
STATE = "opened long, closed long, starts array<long>, ends array<long>, clock long"
CHANGE = "session_id string, silent_from timestamp, silent_to timestamp, dropped boolean"


def merge_stretches(starts: list[int], ends: list[int], times: np.ndarray, gap: int) -> tuple[list[int], list[int]]:
    """Add messages at ``times`` to stretches that lie more than ``gap`` apart."""
    first = np.concatenate([np.asarray(starts, "int64"), times])
    last = np.concatenate([np.asarray(ends, "int64"), times])
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    apart = first[1:] - last[:-1] > gap
    return first[np.r_[True, apart]].tolist(), last[np.r_[apart, True]].tolist()


def silences(opened: int | None, closed: int | None, starts: list[int], ends: list[int], clock: int,
             gap: int) -> dict[int, int | None]:
    """Silences longer than ``gap`` within the open time: start -> end, or None while it lasts at ``clock``."""
    found = {}
    if opened is not None:
        for before, after in zip([opened, *ends], [*starts, None]):
            start = max(before, opened)
            end = min((t for t in (after, closed) if t is not None), default=None)
            if (clock if end is None else end) - start > gap:
                found[start] = end
    return found


def _earliest(known: int | None, times: pd.Series) -> int | None:
    return min([int(t) for t in times] + ([] if known is None else [known]), default=None)


def changed_silences(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState,
                     gap: int) -> Iterator[pd.DataFrame]:
    """One session's silences that are new, have ended, or turn out to be none."""
    opened, closed, starts, ends, clock = state.get if state.exists else (None, None, [], [], 0)
    told = silences(opened, closed, starts, ends, clock, gap)
    for part in rows:
        opened = _earliest(opened, part["at"][part["event"] == "open"])
        closed = _earliest(closed, part["at"][part["event"] == "close"])
        times = part["at"][part["event"] == "message"].to_numpy("int64")
        if len(times):
            starts, ends = merge_stretches(starts, ends, times, gap)
    watermark = state.getCurrentWatermarkMs()
    clock = max(clock, watermark * 1000)
    now = silences(opened, closed, starts, ends, clock, gap)
    state.update((opened, closed, list(starts), list(ends), clock))
    if opened is not None and closed is None:
        overdue = (max([opened, *ends[-1:]]) + gap) // 1000  # reported once the clock has passed it
        if overdue >= watermark:
            state.setTimeoutTimestamp(max(overdue, 1))
    changes = [(key[0], start, end, False) for start, end in now.items() if start not in told or told[start] != end]
    changes += [(key[0], start, None, True) for start in told if start not in now]
    if changes:
        out = pd.DataFrame(changes, columns=["session_id", "silent_from", "silent_to", "dropped"])
        for name in ("silent_from", "silent_to"):
            out[name] = pd.to_datetime(out[name].astype("Int64"), unit="us", utc=True)
        yield out


def silence_changes(connections: DataFrame, messages: DataFrame, max_gap: float = MAX_GAP,
                    clock: DataFrame | None = None) -> DataFrame:
    """Changes to the silences of each session, as they happen.

    ``connections`` (session_id, event, happened_at) and ``messages``
    (session_id, received_at) are streams. ``clock``, a stream with a column
    ``tick_at``, keeps time going while both are idle.
    """
    rows = connections.select("session_id", "event", F.col("happened_at").alias("time")).union(
        messages.select("session_id", F.lit("message"), "received_at"))
    if clock is not None:
        rows = rows.union(clock.select(F.lit(None).cast("string"), F.lit("clock"), "tick_at"))
    # Each row is doubled: the copy with its time moves the clock and ends here, the one without
    # can't come too late. So neither stream loses rows when it lags behind the other.
    timed, timeless = F.col("time"), F.lit(None).cast("timestamp")
    copies = F.when(F.col("event") == "clock", F.array(timed)).otherwise(F.array(timed, timeless))
    rows = (rows.select("session_id", "event", F.unix_micros("time").alias("at"), F.explode(copies).alias("time"))
            .withWatermark("time", "0 seconds").where(F.col("time").isNull()))
    return rows.groupBy("session_id").applyInPandasWithState(
        partial(changed_silences, gap=round(max_gap * 1_000_000)), CHANGE, STATE, "update",
        GroupStateTimeout.EventTimeTimeout)


def start_silence_watch(connections: DataFrame, messages: DataFrame, root: str, max_gap: float = MAX_GAP,
                        clock: DataFrame | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Report silences of open sessions to ``root/silences``, each micro-batch once, also across restarts and replays."""
    def report(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            # State below the batch commits only once every partition is read, also on a replay.
            changes.write.format("noop").mode("overwrite").save()
            versioned.write_once(changes, f"{root}/silences", versioned.batch_name(batch_id))
        finally:
            changes.unpersist()

    return (silence_changes(connections, messages, max_gap, clock).writeStream.outputMode("update")
            .foreachBatch(report).option("checkpointLocation", f"{root}/_checkpoints/silences")
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_silences(spark: SparkSession, root: str) -> DataFrame:
    """Silences reported so far: session_id, silent_from, and silent_to, null while it lasts."""
    changes = versioned.read_committed(spark, f"{root}/silences", f"{CHANGE}, batch_id bigint")
    latest = changes.groupBy("session_id", "silent_from").agg(
        F.max_by(F.struct("silent_to", "dropped"), "batch_id").alias("latest"))
    return latest.where(~F.col("latest.dropped")).select("session_id", "silent_from", "latest.silent_to")
