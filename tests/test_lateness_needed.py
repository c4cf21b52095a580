"""Lateness bounds from the data, against a plain replay of the arrivals."""

from __future__ import annotations

import datetime as dt
import random

from window_uniques.operators.lateness import behind_newest, lateness_needed


def test_equals_a_plain_replay(spark):
    rnd = random.Random(3)
    start = dt.datetime(2024, 10, 1, 23, 50, tzinfo=dt.timezone.utc)
    rows = []
    for _ in range(400):
        arrived = start + dt.timedelta(milliseconds=500 * rnd.randrange(4000))
        rows.append((int(arrived.timestamp()) - int(rnd.expovariate(0.01)), arrived, rnd.random() < 0.2))
    rows.append((int(start.timestamp()) + 90_000, start + dt.timedelta(seconds=700), False))  # a date in the future
    behind = {True: [], False: []}
    for ts, arrived, loaded in rows:
        behind[loaded].append(max(t for t, a, _ in rows if a <= arrived) - ts)
    want = set()
    for loaded, late in behind.items():
        for permille in (900, 990, 999, 1000):
            bound = next(x for x in sorted(late) if sum(y <= x for y in late) * 1000 >= permille * len(late))
            want.add((loaded, permille, bound, sum(y <= bound for y in late)))
    frames = spark.createDataFrame(rows, "ts long, timestamp timestamp, loaded boolean")
    got = lateness_needed(frames, "loaded").select("loaded", "permille", "lateness_seconds", "kept")
    assert {tuple(r) for r in got.collect()} == want
    assert lateness_needed(frames.limit(0), "loaded").isEmpty()


def test_frames_are_computed_once(spark):
    start = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    computed = spark.sparkContext.accumulator(0)

    def frame(i):
        computed.add(1)
        return i % 7, start + dt.timedelta(hours=i)

    frames = spark.createDataFrame(spark.sparkContext.range(50, numSlices=3).map(frame), "ts long, timestamp timestamp")
    behind = behind_newest(frames).collect()
    assert sorted(r["behind"] for r in behind) == sorted(min(i, 6) - i % 7 for i in range(50))
    assert computed.value == 50


def test_repeated_rows_and_null_kinds_are_kept(spark):
    at = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    rows = [(9, at, None), (9, at, None), (4, at, True)]
    frames = spark.createDataFrame(rows, "ts long, timestamp timestamp, loaded boolean")
    assert sorted((r["ts"], r["behind"]) for r in behind_newest(frames).collect()) == [(4, 5), (9, 0), (9, 0)]
