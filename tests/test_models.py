"""Seasonal models compared with a brute-force pandas computation."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from window_uniques.operators.models import detect_anomalous_minutes, forecast_next_day


def _counts(spark, rows):
    return spark.createDataFrame(rows, "s long, users long").select(
        F.timestamp_seconds("s").alias("window_start"), F.timestamp_seconds(F.col("s") + 60).alias("window_end"), "users"
    )


BASE = int(dt.datetime(2024, 10, 7, tzinfo=dt.timezone.utc).timestamp())


def _synthetic(days=35, seed=3, outage=None):
    """Made-up per-minute counts with daily and weekly cycles, one burst and an optional outage."""
    rnd = random.Random(seed)
    counts = {}
    for d in range(days):
        for m in range(1440):
            level = 5 + (m // 60) % 6 + (3 if d % 7 < 5 else 0)
            n = max(0, level + rnd.randint(-2, 2))
            if n:
                counts[BASE + d * 86400 + m * 60] = n
    counts[BASE + 10 * 86400 + 600 * 60] = 400  # a burst
    for s in outage or ():
        counts.pop(s, None)
    return sorted(counts.items())


def test_forecast_matches_brute_force(spark):
    rows = _synthetic()
    got = {r.window_start: (r.forecast_users, r.history_days) for r in forecast_next_day(_counts(spark, rows)).collect()}
    df = pd.DataFrame(rows, columns=["s", "users"])
    df["day"] = df.s // 86400
    last = df.day.max()
    target = last + 1
    assert len(got) == 1440
    for minute in (0, 3, 4, 600, 1437):
        total = 0
        for k in range(1, 5):
            d = target - 7 * k
            hit = df[(df.day == d) & ((df.s % 86400) // 60 == minute)]
            total += int(hit.users.sum())
        key = dt.datetime.fromtimestamp(target * 86400 + minute * 60, dt.timezone.utc).replace(tzinfo=None)
        assert got[key] == (total / 4, 4)


def test_anomalies_flag_the_burst_and_silence(spark):
    rows = _synthetic()
    flagged = detect_anomalous_minutes(_counts(spark, rows)).collect()
    kinds = {(r.window_start, r.kind) for r in flagged}
    base = dt.datetime(2024, 10, 7) + dt.timedelta(days=10, minutes=600)
    assert (base, "spike") in kinds
    assert all(r.kind in ("spike", "drop") for r in flagged)
    # most ordinary minutes are not flagged
    assert len(flagged) < 0.05 * 35 * 1440


def test_anomalies_match_brute_force(spark):
    silent = [BASE + 3 * 86400 + (13 * 60 + k) * 60 for k in range(10)]  # ten silent minutes
    rows = _synthetic(days=21, seed=11, outage=silent)
    got = {(r.window_start, r.kind, round(r.score, 6)) for r in detect_anomalous_minutes(_counts(spark, rows)).collect()}
    df = pd.DataFrame(rows, columns=["s", "users"])
    df["day"] = df.s // 86400
    grid = pd.DataFrame([(d, m) for d in sorted(df.day.unique()) for m in range(1440)], columns=["day", "minute"])
    df["minute"] = (df.s % 86400) // 60
    dense = grid.merge(df[["day", "minute", "users"]], on=["day", "minute"], how="left").fillna({"users": 0})
    dense["weekday"] = pd.to_datetime(dense.day * 86400, unit="s").dt.dayofweek
    dense["hour"] = dense.minute // 60
    dense["expected"] = dense.groupby(["weekday", "hour"]).users.transform("median")
    dense["absdev"] = (dense.users - dense.expected).abs()
    dense["mad"] = dense.groupby(["weekday", "hour"]).absdev.transform("median")
    dense["scale"] = (dense.mad * 1.4826).clip(lower=1.0)
    dense["score"] = (dense.users - dense.expected) / dense.scale
    flagged = dense[dense.score.abs() > 5.0]
    want = {
        (
            dt.datetime.fromtimestamp(int(r.day * 86400 + r.minute * 60), dt.timezone.utc).replace(tzinfo=None),
            "spike" if r.score > 0 else "drop",
            round(float(r.score), 6),
        )
        for r in flagged.itertuples()
    }
    assert got == want
    kinds = {k for _, k, _ in got}
    assert kinds == {"spike", "drop"}


def test_models_on_no_history(spark):
    empty = _counts(spark, [])
    assert forecast_next_day(empty).count() == 0
    assert detect_anomalous_minutes(empty).count() == 0


def test_forecast_divides_by_the_weeks_that_exist(spark):
    rows = [(BASE + d * 86400 + m * 60, 100) for d in range(7) for m in (0, 700)]
    got = {r.forecast_users for r in forecast_next_day(_counts(spark, rows)).collect()}
    assert got == {0.0, 100.0}


def test_a_silent_day_and_an_outage_in_thin_traffic_are_drops(spark):
    rnd = random.Random(5)
    rows = [(1000, 1)]  # a stray frame of 1970
    for d in range(35):
        for m in range(1440):
            silent = d == 24 or (d == 30 and 600 <= m < 720)
            if not silent and (n := rnd.choice([0, 1, 1, 2])):
                rows.append((BASE + d * 86400 + m * 60, n))
    drops = {r.window_start for r in detect_anomalous_minutes(_counts(spark, rows)).collect() if r.kind == "drop"}
    start = dt.datetime(2024, 10, 7)
    wanted = {start + dt.timedelta(days=24, minutes=m) for m in range(1440)}
    wanted |= {start + dt.timedelta(days=30, minutes=m) for m in range(600, 720)}
    assert drops == wanted
