"""Exact period counts that are stored and brought up to date."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from tests.conftest import sorted_rows
from window_uniques.plans.period_store import add_arrivals, period_counts

DAY = 86_400


def _frames(n: int = 600) -> list[tuple[str, int, dt.datetime]]:
    rnd = random.Random(8)
    start = dt.datetime(2024, 12, 20, tzinfo=dt.timezone.utc)
    out = []
    for _ in range(n):
        arrived = start + dt.timedelta(seconds=rnd.randrange(20 * DAY))
        out.append((f"u{rnd.randrange(90)}", int(arrived.timestamp()) - rnd.choice([0, 0, 0, 1, 3, 30]) * DAY, arrived))
    return out


def _plain(frames):
    first: dict[tuple, dt.date] = {}
    for uid, ts, arrived in frames:
        day = dt.datetime.fromtimestamp(ts, dt.timezone.utc).date()
        starts = {"day": day, "week": day - dt.timedelta(days=day.weekday()), "month": day.replace(day=1), "year": day.replace(month=1, day=1)}
        for period, start in starts.items():
            key = (period, dt.datetime.combine(start, dt.time()), uid)
            first[key] = min(first.get(key, arrived.date()), arrived.date())
    out: dict[tuple, list[dt.date]] = {}
    for (period, start, _), arrived in first.items():
        out.setdefault((period, start), []).append(arrived)
    return sorted_rows((p, s, len(a), max(a)) for (p, s), a in out.items())


def _files(store: str) -> dict[str, set[str]]:
    return {d.name: {f.name for f in d.glob("*.parquet")} for d in Path(store, "days").glob("day=*")}


def test_arrivals_in_any_portions_give_the_same_counts(spark, scratch):
    frames = _frames()
    table = spark.createDataFrame(frames, "uid string, ts long, timestamp timestamp")
    for name, days in (("at once", 40), ("weekly", 7)):
        store = f"{scratch}/{name}"
        for begin in range(0, 20, days):
            low, high = (dt.datetime(2024, 12, 20, tzinfo=dt.timezone.utc) + dt.timedelta(days=d) for d in (begin, begin + days))
            add_arrivals(spark.createDataFrame([f for f in frames if low <= f[2] < high], table.schema), store)
        assert sorted_rows(period_counts(spark, store).collect()) == _plain(frames)
    before = _files(store)
    add_arrivals(table, store)
    assert _files(store) == before
    late = [("new", int(frames[0][2].timestamp()) // DAY * DAY, dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc))]
    add_arrivals(spark.createDataFrame(late, table.schema), store)
    assert sum(files != before.get(day) for day, files in _files(store).items()) == 1
    assert sorted_rows(period_counts(spark, store).collect()) == _plain(frames + late)


def test_more_users_than_one_bitmap_holds(spark, scratch):
    frames = spark.range(70_000).selectExpr("concat('u', id) AS uid", "1735000000 AS ts", "timestamp_seconds(1735000100) AS timestamp")
    add_arrivals(frames, scratch)
    assert {r.users for r in period_counts(spark, scratch).collect()} == {70_000}


def test_an_empty_store(spark, scratch):
    assert period_counts(spark, f"{scratch}/none").isEmpty()
    add_arrivals(spark.createDataFrame([], "uid string, ts long, timestamp timestamp"), f"{scratch}/nothing")
    assert period_counts(spark, f"{scratch}/nothing").isEmpty()
