"""Users of a trailing span at every minute, against counting each minute by itself."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from window_uniques.operators.trailing import distinct_users_trailing


def _plain(frames, span):
    out = {}
    for uid, ts in frames:
        for minute in range(ts // 60 + 1, (ts + span) // 60 + 1):
            out.setdefault(minute * 60, set()).add(uid)
    return {m: len(users) for m, users in out.items()}


@pytest.mark.parametrize("span", [60, 300, 3600])
def test_equals_counting_every_minute(spark, span):
    rnd = random.Random(span)
    frames = [("crawler", t) for t in range(0, 20_000, 7)] + [(f"u{rnd.randrange(30)}", rnd.randrange(200_000)) for _ in range(300)]
    frames += [("", 0), ("", 59), ("late", 253_402_000_000)]
    got = distinct_users_trailing(spark.createDataFrame(frames, "uid string, ts long"), span)
    got = {r.m: r.users for r in got.select(F.unix_seconds("as_of").alias("m"), "users").collect()}
    assert got == _plain(frames, span)


def test_no_frames_and_uneven_spans(spark):
    none = spark.createDataFrame([], "uid string, ts long")
    assert distinct_users_trailing(none).isEmpty()
    with pytest.raises(ValueError):
        distinct_users_trailing(none, span=90, step=60)
