"""Windows that are published when their own frames stop arriving."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from window_uniques.sources.messages import read_messages
from window_uniques.streaming.settled import publish_settled

NOW = {"availableNow": True}
HOUR = 3_600_000


def _write(spark, folder: str, name: int, messages: list[tuple[str, int, int]]) -> None:
    """One file of messages (uid, event second, arrival in milliseconds)."""
    rows = [(f'{{"uid":"{u}","ts":{ts}}}' if u else "", "frames", 0, name * 1000 + i, at) for i, (u, ts, at) in enumerate(messages)]
    table = spark.createDataFrame(rows, "value string, topic string, partition int, offset long, at long").coalesce(1)
    table = table.select(F.lit(None).cast("string").alias("key"), "value", "topic", "partition", "offset", F.timestamp_millis("at").alias("timestamp"), F.lit(1).alias("timestamp_type"))
    table.write.parquet(f"{folder}/part={name}")
    for f in os.listdir(f"{folder}/part={name}"):
        os.utime(f"{folder}/part={name}/{f}", (1_000_000_000 + name, 1_000_000_000 + name))


def _run(spark, folder: str, out: str) -> list[tuple[int, int, int]]:
    stream = read_messages(spark, "parquet", streaming=True, path=f"{folder}/*", maxFilesPerTrigger="1")
    publish_settled(stream, out, NOW).awaitTermination()
    rows = spark.read.parquet(f"{out}/published").select(F.unix_seconds("window_start"), F.unix_millis("settled_at"), "users")
    return sorted(tuple(r) for r in rows.collect())


MESSAGES = [
    ("a", 5, 1_000), ("b", 6, 2_000), ("a", 7, 2_000),
    ("far", 250_000_000_000, 3_000),  # a date in the future closes nothing else
    ("c", 8, 2_000 + HOUR - 1),  # winds the first minute's timer up again
    ("d", 65, 5_000 + HOUR),
    ("a", 9, 2_000 + 2 * HOUR - 1),  # opens a settled minute, but with no new user
    ("e", 10, 2_000 + 2 * HOUR),
    ("", 0, 2_000 + 3 * HOUR),  # a message without a frame moves time too
]
PUBLISHED = [(0, 2_000 + 2 * HOUR - 1, 3), (0, 2_000 + 3 * HOUR, 4), (60, 5_000 + 2 * HOUR, 1), (249_999_999_960, 3_000 + HOUR, 1)]


def test_batches_and_restarts_change_nothing(spark, scratch):
    for name, cuts in {"one": [0, 9], "two": [0, 4, 9], "many": [0, 2, 3, 5, 7, 8, 9]}.items():
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            _write(spark, f"{scratch}/{name}", i, MESSAGES[a:b])
            if name == "two":
                got = _run(spark, f"{scratch}/{name}", f"{scratch}/out-{name}")
        got = _run(spark, f"{scratch}/{name}", f"{scratch}/out-{name}")
        assert got == PUBLISHED, name


def test_neighbouring_windows_share_their_state(spark, scratch):
    minutes = [("a", 60 * i, 1_000 + i) for i in range(200)]
    _write(spark, f"{scratch}/near", 0, [*minutes, ("", 0, 2_000 + HOUR)])
    stream = read_messages(spark, "parquet", streaming=True, path=f"{scratch}/near/*")
    query = publish_settled(stream, f"{scratch}/out-near", NOW)
    query.awaitTermination()
    rows = spark.read.parquet(f"{scratch}/out-near/published").select(F.unix_seconds("window_start"), F.unix_millis("settled_at"), "users")
    assert sorted(tuple(r) for r in rows.collect()) == [(ts, at + HOUR, 1) for _, ts, at in minutes]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < len(minutes)
