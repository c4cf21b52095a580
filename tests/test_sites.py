"""Forecasts for many sites; all reports here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from window_uniques.operators.sites import SLOTS, fit_week, forecast_site_week, site_forecast_errors, weekly_growth
from window_uniques.plans import sites

MONDAY = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
SCHEMA = "site_id long, window_start timestamp, users long"


def _reports(spark, levels, weeks=4):
    """Every tenth minute of some weeks: twice as busy in the second half of each day."""
    rows = spark.range(weeks * 7 * 144).select((F.col("id") * 600).alias("s"))
    rows = rows.withColumn("busy", F.when(F.col("s") % 86400 >= 43200, 2).otherwise(1))
    each = F.explode(F.create_map(*[F.lit(x).cast("long") for pair in levels.items() for x in pair])).alias("site_id", "level")
    start = F.timestamp_seconds(F.col("s") + int(MONDAY.timestamp()))
    return rows.select("*", each).select("site_id", start.alias("window_start"), (F.col("busy") * F.col("level")).alias("users"))


def test_growth_and_level_ignore_an_outage_and_a_burst():
    usual = 50 + 10 * np.sin(np.arange(SLOTS))
    weeks = usual * 1.1 ** np.arange(8)[:, None]
    weeks[3, 100:200] = 0
    weeks[5, 150:160] *= 9
    assert weekly_growth(weeks) == pytest.approx(1.1, rel=1e-3)
    level, _ = fit_week(weeks)
    assert level == pytest.approx(usual * 1.1**8, rel=1e-2)
    assert weekly_growth(np.zeros((3, SLOTS))) == 1.0
    assert fit_week(np.zeros((1, SLOTS)))[0].sum() == 0


def test_steady_sites_are_forecast_exactly_and_add_up(spark):
    got = forecast_site_week(_reports(spark, {7: 100, 8: 30})).toPandas()
    assert len(got) == 3 * 7 * 1440
    assert got["window_start"].min() == dt.datetime(2025, 3, 31)
    total = got[got["site_id"].isna()].set_index("window_start")["forecast_users"]
    summed = got.dropna().groupby("window_start")["forecast_users"].sum()
    assert np.allclose(total.sort_index(), summed.sort_index())
    noon = got[got["window_start"] == dt.datetime(2025, 4, 1, 18, 7)].set_index("site_id")["forecast_users"]
    # One or two of a quarter's fifteen minutes have users.
    assert 200 / 15 <= noon[7] <= 400 / 15
    assert noon[7] / noon[8] == pytest.approx(100 / 30)


def test_repeats_revisions_nulls_and_further_columns_change_nothing(spark):
    reports = _reports(spark, {1: 10})
    lower = reports.withColumn("users", F.col("users") - 1)
    odd = spark.createDataFrame([(None, MONDAY, 5), (1, None, 5), (1, MONDAY, None)], SCHEMA)
    dirty = reports.union(reports).union(lower).union(odd).withColumn("minute", F.lit("x")).withColumn("variance", F.lit(1))
    rows = [sorted(map(str, forecast_site_week(r).collect())) for r in (reports, dirty)]
    assert rows[0] == rows[1]


def test_new_site_is_judged_by_its_own_weeks(spark):
    late = _reports(spark, {2: 40}).where(F.col("window_start") >= F.lit(MONDAY + dt.timedelta(weeks=3)))
    got = forecast_site_week(_reports(spark, {1: 40}).union(late)).where("site_id is not null")
    assert [r.m for r in got.groupBy("site_id").agg(F.avg("forecast_users").alias("m")).collect()] == pytest.approx([6.0, 6.0], rel=0.2)


def test_no_reports(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert forecast_site_week(empty).isEmpty()
    assert site_forecast_errors(empty).isEmpty()


def test_held_out_week_beats_the_week_before(spark, data_root):
    rows = sites.site_forecast_errors(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) == 3
    assert all(r.minutes == 10080 and r.forecast_error < r.last_week_error for r in rows)
