"""Users per window, published once the window's own frames stop arriving.

A watermark closes all windows at once, so one frame with a far-future date can close
minutes that are still filling.  Here every window has a timer of its own, which each of its
frames winds up again.  When it runs out, the window's distinct users are published; a
frame that arrives later opens the window again, and a larger number is published then.

Time is the arrival time of messages, so a replay gives the same publications as the live
run, however the messages are cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from window_uniques.functions import time as TM
from window_uniques.operators import frames as FR
from window_uniques.streaming import jobs as J

#: Arrivals out of order by less than this are not taken for late.
DISORDER_MS = 1
#: Neighbouring windows that share a state: a call costs milliseconds, however few frames it brings.
WINDOWS_TOGETHER = 64
_OUT = "window_start long, settled_ms long, users long"


class SettleWindows(StatefulProcessor):
    """Keeps of every window its users, its latest arrival and the number published last.

    The windows of a key share one timer, which runs out with the first of them.
    """

    def __init__(self, quiet_ms: int, disorder_ms: int) -> None:
        self.quiet_ms, self.disorder_ms = quiet_ms, disorder_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getListState("seen", "start long, latest long, users long, published long")
        self.uids = handle.getListState("uids", "start long, uids array<string>")

    def close(self) -> None:
        pass

    def _timer(self, latest: int) -> int:
        """The last moment before the watermark passes the end of the quiet time."""
        return latest + self.quiet_ms - self.disorder_ms - 1

    def _next_timer(self, seen: dict[int, tuple[int, int, int]]) -> int | None:
        return min((self._timer(latest) for latest, users, published in seen.values() if users > published), default=None)

    def _load(self) -> dict[int, tuple[int, int, int]]:
        return {start: (latest, users, published) for start, latest, users, published in self.seen.get()}

    def _save(self, seen: dict[int, tuple[int, int, int]], timer: int | None) -> None:
        """Keep ``seen`` and move the timer, which was set to ``timer``."""
        self.seen.put([(start, *window) for start, window in seen.items()])
        following = self._next_timer(seen)
        if following != timer:
            if timer is not None:
                self.handle.deleteTimer(timer)
            if following is not None:
                self.handle.registerTimer(following)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        rows = pd.concat(rows).sort_values("arrived_ms")
        seen = self._load()
        timer = self._next_timer(seen)
        known = {start: set() for start in rows["start"].unique().tolist()}
        if not seen.keys().isdisjoint(known):
            for start, uids in self.uids.get():
                if start in known:
                    known[start].update(uids)
        new, out = {}, []
        for start, uid, arrived in zip(rows["start"].tolist(), rows["uid"].tolist(), rows["arrived_ms"].tolist(), strict=True):
            latest, users, published = seen.get(start, (arrived, 0, 0))
            if arrived - latest >= self.quiet_ms and users > published:
                out.append((start, latest + self.quiet_ms, users))
                published = users
            if uid not in known[start]:
                known[start].add(uid)
                new.setdefault(start, []).append(uid)
                users += 1
            seen[start] = (max(latest, arrived), users, published)
        if new:
            self.uids.appendList(list(new.items()))
        self._save(seen, timer)
        if out:
            yield self._rows(out)

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        seen, now, out = self._load(), timerValues.getCurrentWatermarkInMs(), []
        for start, (latest, users, published) in seen.items():
            if users > published and self._timer(latest) < now:
                out.append((start, latest + self.quiet_ms, users))
                seen[start] = (latest, users, users)
        if out:
            self._save(seen, None)
            yield self._rows(out)

    @staticmethod
    def _rows(rows: list[tuple[int, int, int]]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["window_start", "settled_ms", "users"]).astype("int64")


def settled_counts(messages: DataFrame, quiet="1 hour", size="1 minute", disorder_ms: int = DISORDER_MS) -> DataFrame:
    """Publications ``window_start, settled_at, users`` of a stream of topic messages.

    A window settles when ``quiet`` has passed since its latest frame arrived, measured by the newest
    ``timestamp`` of all messages.  Messages should come in order of ``timestamp``; give ``disorder_ms`` if
    partitions run apart, as older ones are dropped.  Repeated messages change nothing.
    The distinct users of up to ``WINDOWS_TOGETHER`` neighbouring windows are held in the task that adds to them;
    windows stay in the state for good.
    """
    J._use_rocksdb(messages.sparkSession)
    arrived = messages.withColumn("arrived", F.date_trunc("millisecond", "timestamp")).withWatermark("arrived", f"{disorder_ms} milliseconds")
    valid, _ = FR.validate_frames(FR.decode_frames(arrived))
    start = TM.window_start_seconds(F.col("ts"), TM.seconds_of(size))
    together = F.floor(start / (TM.seconds_of(size) * WINDOWS_TOGETHER))
    rows = valid.select(together.alias("together"), start.alias("start"), "uid", "arrived", F.unix_millis("arrived").alias("arrived_ms"))
    settled = rows.groupBy("together").transformWithStateInPandas(
        SettleWindows(TM.seconds_of(quiet) * 1000, disorder_ms), _OUT, outputMode="append", timeMode="eventTime"
    )
    return settled.select(F.timestamp_seconds("window_start").alias("window_start"), F.timestamp_millis("settled_ms").alias("settled_at"), "users")


def publish_settled(messages: DataFrame, folder: str, trigger=None, **options):
    """Run ``settled_counts`` into ``<folder>/published``; a restart goes on from its checkpoint and publishes nothing twice."""
    counts = settled_counts(messages, **options)
    return J.start_query(
        messages.sparkSession,
        counts.writeStream.format("parquet").option("path", f"{folder}/published").option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or J.DEFAULT_TRIGGER)),
    )
