"""Window and period counts: rows vs frames vs users, calendar edges, invariants."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from window_uniques.operators import counts as C
from window_uniques.operators import frames as FR
from window_uniques.operators.windows import tumble

T = 1542105600  # 2018-11-13 10:40:00 UTC

# Made-up frames.
X1 = [
    '{"uid":"a","ts":1542105600}',
    '{"uid":"a","ts":1542105600,"page":"/repeat"}',
    '{"uid":"a","ts":1542105630}',
    '{"uid":"b","ts":1542105659}',
    '{"uid":"a","ts":1542105660}',
    '{"uid":42,"ts":1542105780}',
    '{"uid":"42","ts":1542105780}',
]


def _frames(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    df = df.withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0))
    return FR.valid_frames(df)


def _by_start(df, col="users"):
    return {r.s - T: r[col] for r in df.select(F.unix_seconds("window_start").alias("s"), col).collect()}


def test_rows_frames_users_differ(spark):
    frames = _frames(spark, X1)
    rows = C.count_per_window(tumble(frames))
    assert _by_start(rows, "rows") == {0: 4, 60: 1, 180: 2}
    assert _by_start(C.distinct_frames_per_window(frames)) == {0: 3, 60: 1, 180: 1}
    assert _by_start(C.distinct_users_per_window(frames)) == {0: 2, 60: 1, 180: 1}
    m = {r.s - T: (r.rows, r.frames, r.users) for r in C.window_measures(frames).select(
        F.unix_seconds("window_start").alias("s"), "rows", "frames", "users").collect()}
    assert m == {0: (4, 3, 2), 60: (1, 1, 1), 180: (2, 1, 1)}


def test_window_bounds_are_half_open(spark):
    frames = _frames(spark, ['{"uid":"a","ts":1542105659}', '{"uid":"a","ts":1542105660}'])
    got = sorted(
        (r.s, r.e) for r in tumble(frames).select(
            F.unix_seconds("window_start").alias("s"), F.unix_seconds("window_end").alias("e")).collect()
    )
    assert got == [(T, T + 60), (T + 60, T + 120)]


# Made-up frames around calendar edges.
X4 = [("a", 1704067199), ("a", 1704067200), ("b", 1704671999), ("a", 1704672000), ("a", 1709208000), ("c", 1709251200)]

EXPECTED_UTC = {
    "day": {"2023-12-31": 1, "2024-01-01": 1, "2024-01-07": 1, "2024-01-08": 1, "2024-02-29": 1, "2024-03-01": 1},
    "week": {"2023-12-25": 1, "2024-01-01": 2, "2024-01-08": 1, "2024-02-26": 2},
    "month": {"2023-12-01": 1, "2024-01-01": 2, "2024-02-01": 1, "2024-03-01": 1},
    "year": {"2023-01-01": 1, "2024-01-01": 3},
}
EXPECTED_BELGRADE = {
    "day": {"2024-01-01": 1, "2024-01-08": 2, "2024-02-29": 1, "2024-03-01": 1},
    "week": {"2024-01-01": 1, "2024-01-08": 2, "2024-02-26": 2},
    "month": {"2024-01-01": 2, "2024-02-01": 1, "2024-03-01": 1},
    "year": {"2024-01-01": 3},
}


def _x4(spark):
    return spark.createDataFrame(X4, "uid string, ts long")


def test_calendar_periods_utc(spark):
    for period, want in EXPECTED_UTC.items():
        got = {str(r.period_start): r.users for r in C.distinct_users_per_period(_x4(spark), period).collect()}
        assert got == want, period


def test_calendar_periods_belgrade_in_one_pass(spark):
    got = {}
    for r in C.distinct_users_per_periods(_x4(spark), tz="Europe/Belgrade").collect():
        got.setdefault(r.period, {})[str(r.period_start)] = r.users
    assert got == EXPECTED_BELGRADE


def test_all_granularities(spark):
    rows = C.users_at_all_granularities(_x4(spark)).collect()
    kinds = {}
    for r in rows:
        kinds.setdefault(r.period, {})[r.period_start] = r.users
    assert set(kinds) == {"minute", "day", "week", "month", "year"}
    assert kinds["year"] == {dt.datetime(2023, 1, 1): 1, dt.datetime(2024, 1, 1): 3}
    assert sum(kinds["minute"].values()) == 6


uids = st.sampled_from(["a", "b", "c", "1042", "", "Ä ", "A"])
frames_strategy = st.lists(st.tuples(uids, st.integers(min_value=0, max_value=600)), min_size=0, max_size=60)


@settings(max_examples=15, deadline=None)
@given(frames_strategy, st.integers(min_value=1, max_value=5), st.randoms())
def test_counts_ignore_order_partitioning_and_repeats(spark, rows, parts, rnd):
    if not rows:
        return
    base = spark.createDataFrame(rows, "uid string, ts long")
    shuffled = list(rows) + rows[: len(rows) // 3]
    rnd.shuffle(shuffled)
    other = spark.createDataFrame(shuffled, "uid string, ts long").repartition(parts)
    for fn in (C.distinct_users_per_window, C.distinct_frames_per_window):
        a = sorted(tuple(r) for r in fn(base).collect())
        b = sorted(tuple(r) for r in fn(other).collect())
        assert a == b
    # users <= frames <= rows in every window, and both match a brute-force count
    got = {r.window_start: (r.users, r.frames, r.rows) for r in _measures(base).collect()}
    brute = {}
    for uid, ts in rows:
        brute.setdefault(ts - ts % 60, []).append((uid, ts))
    assert len(got) == len(brute)
    for start, items in brute.items():
        users = len({u for u, _ in items})
        frames = len(set(items))
        assert got[start] == (users, frames, len(items))


def _measures(df):
    with_ids = df.withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id()
    )
    return C.window_measures(with_ids).select(
        (F.unix_seconds("window_start")).alias("window_start"), "users", "frames", "rows"
    )


def test_approx_users_ignore_partitioning_and_repeats(spark):
    rows = [(f"u{i}", 0) for i in range(40000)]
    results = set()
    for parts in (1, 5, 16):
        shuffled = rows + rows[:7000]
        random.Random(parts).shuffle(shuffled)
        df = tumble(spark.createDataFrame(shuffled, "uid string, ts long").repartition(parts))
        results.add(C.approx_users(df, C.WINDOW).first().users)
    assert len(results) == 1
    assert abs(results.pop() - 40000) / 40000 < 0.05


def test_approx_users_exact_when_small_and_close_when_large(spark):
    rnd = random.Random(7)
    rows = [(f"u{i}", 0) for i in range(5000)] + [("", 60), ("x", 60), ("y", 120)]
    rnd.shuffle(rows)
    df = tumble(spark.createDataFrame(rows, "uid string, ts long"))
    got = {r.s: r.users for r in C.approx_users(df, C.WINDOW).select(
        F.unix_seconds("window_start").alias("s"), "users").collect()}
    assert got[60] == 2.0 and got[120] == 1.0
    assert abs(got[0] - 5000) / 5000 < 0.05


def _exchanges_fed_by_partial_aggregation(df):
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    return shuffles and all("HashAggregate" in lines[i + 1] for i in shuffles)


def test_distinct_counts_pre_aggregate_before_every_shuffle(spark):
    # one made-up uid holds a third of the rows, all in one minute
    rows = [("hot", 5)] * 3000 + [(f"u{i}", i % 600) for i in range(6000)]
    frames = spark.createDataFrame(rows, "uid string, ts long")
    assert _exchanges_fed_by_partial_aggregation(C.distinct_users_per_window(frames))
    assert _exchanges_fed_by_partial_aggregation(C.distinct_users_per_period(frames, "day"))
    got = {r.s: r.users for r in C.distinct_users_per_window(frames).select(
        F.unix_seconds("window_start").alias("s"), "users").collect()}
    assert got[0] == 1 + len({i for i in range(6000) if i % 600 < 60})


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_measures_shuffle_three_times(spark):
    rows = [("a", 5, "t", 0, 1), ("a", 5, "t", 0, 1), ("a", 5, "t", 0, 2), ("b", 6, "t", 1, 1), ("b", 61, "t", 1, 2)]
    measures = C.window_measures(spark.createDataFrame(rows, "uid string, ts long, topic string, partition int, offset long"))
    assert _plan(measures).count("Exchange hashpartitioning") == 3
    assert sorted((r.rows, r.frames, r.users) for r in measures.collect()) == [(1, 1, 1), (3, 2, 2)]


def test_periods_reduce_frames_before_copying_them(spark):
    frames = spark.createDataFrame([("a", 5), ("a", 6), ("b", 90_000)], "uid string, ts long")
    for df in (C.distinct_users_per_periods(frames), C.users_at_all_granularities(frames)):
        plan = _plan(df)
        assert "HashAggregate" in plan[plan.index("Generate explode"):]


def test_repeated_messages_are_dropped_without_a_sort(spark):
    from window_uniques.operators.frames import distinct_messages

    rows = [("k", "v", "t", 0, 1), ("k", "v", "t", 0, 1), (None, None, "t", 0, 2), (None, None, "t", 0, 2), ("k", "v", "t", 1, 1)]
    once = distinct_messages(spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long"))
    assert "Sort" not in _plan(once)
    assert once.count() == 3


def test_calendar_jobs_on_no_frames(spark):
    from window_uniques.operators import activity as A

    empty = spark.createDataFrame([], "uid string, ts long")
    counts = C.distinct_users_per_window(empty)
    assert A.quiet_minutes_per_day(counts).columns == ["day", "active_minutes", "quiet_minutes"]
    assert A.quiet_minutes_per_day(counts).count() == 0
    assert A.cumulative_users_per_day(empty).count() == 0
