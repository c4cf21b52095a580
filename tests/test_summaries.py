"""Daily user summaries answer periods like exact counts, however the frames were added."""

from __future__ import annotations

import os

from window_uniques.operators.counts import users_at_all_granularities
from window_uniques.plans import summaries, topic


def _by_period(rows):
    return {(r["period"], r["period_start"]): r["users"] for r in rows if r["period"] != "minute"}


def test_portions_with_repeats_give_the_exact_periods(spark, data_root, scratch):
    frames = topic.topic_frames(spark, os.path.join(data_root, "sf0.001")).cache()
    want = _by_period(users_at_all_granularities(frames).collect())
    store = f"{scratch}/store"
    summaries.add_frames(frames.where("ts % 3 = 0"), store)
    summaries.add_frames(frames.where("ts % 3 <= 1"), store)
    stored = summaries.add_frames(frames.where("ts % 3 = 2"), store)
    got = _by_period(summaries.users_per_period(stored).collect())
    assert got.keys() == want.keys()
    for key, users in want.items():
        assert abs(got[key] - users) <= (0.05 * users if users > 10 else 0)


def test_large_days_stay_small_and_close(spark, scratch):
    frames = spark.range(120_000).selectExpr("cast(id % 60000 as string) as uid", "86400 * (id % 2) as ts")
    stored = summaries.add_frames(frames, f"{scratch}/store")
    assert max(len(r["users"]) for r in stored.collect()) < 300_000
    year = [r["users"] for r in summaries.users_per_period(stored, ["year"]).collect()]
    assert len(year) == 1 and abs(year[0] - 60_000) < 3_000


def test_empty_store_has_no_periods(spark, scratch):
    assert summaries.users_per_period(summaries.read_summaries(spark, f"{scratch}/none")).count() == 0
