"""Forecasts of users per minute for many sites that add up to the forecast of their total.

Every site gets a model of its own, and so does the sum of all sites.  A model knows how busy
each quarter of an hour of the week usually is, and how much the site grows from week to
week.  Outages and bursts hardly count, because each quarter's level is the mean of the
middle half of its weeks.  The sites' forecasts and the total's never agree exactly; the
difference is shared out by how uncertain each forecast is, so that the sum holds afterwards.

Reports are first added up to quarters of an hour, so a model reads at most 672 rows a week
of history however long the table is, and the sites are fitted side by side.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_uniques.session import reliable_checkpoint

QUARTER, DAY = 900, 86_400
SLOTS = 7 * DAY // QUARTER  # quarters of an hour in a week
MINUTES = 7 * DAY // 60


def weekly_growth(weeks: np.ndarray) -> float:
    """Factor by which a (week, slot) table grows a week: the median over all pairs of weeks."""
    usual = np.median(weeks, axis=0)
    busy = usual > 0
    if not busy.any():
        return 1.0
    level = np.median(weeks[:, busy] / usual[busy], axis=1)
    at = np.flatnonzero(level > 0)
    first, second = np.triu_indices(len(at), 1)
    if not len(first):
        return 1.0
    return float(np.exp(np.median(np.log(level[at[second]] / level[at[first]]) / (at[second] - at[first]))))


def fit_week(weeks: np.ndarray) -> tuple[np.ndarray, float]:
    """Next week's users a minute in each slot, and the squared error per expected user."""
    n = len(weeks)
    grown = weeks * weekly_growth(weeks) ** np.arange(n, 0, -1)[:, None]
    outer = (n + 1) // 4
    middle = np.sort(grown, axis=0)[outer : n - outer]
    level = middle.mean(axis=0)
    busy = level > 0
    apart = (grown[:, busy] - level[busy]) ** 2 / level[busy]
    return level, float(np.median(apart)) if busy.any() else 0.0


def by_minute(level: np.ndarray) -> np.ndarray:
    """Values for every minute of the week, on straight lines between the middles of the slots."""
    middles = (np.arange(-1, SLOTS + 1) + 0.5) * (QUARTER // 60)
    return np.interp(np.arange(MINUTES) + 0.5, middles, np.concatenate([level[-1:], level, level[:1]]))


def _forecast(rows: pd.DataFrame) -> pd.DataFrame:
    """Forecast one series from its quarters; weeks before its first report are no history."""
    first = rows["week"].min()
    weeks = np.zeros((rows["weeks"].iloc[0] - first, SLOTS))
    weeks[rows["week"] - first, rows["slot"]] = rows["users"] / (QUARTER // 60)
    level, spread = fit_week(weeks)
    users = by_minute(level)
    series = {"site_id": rows["site_id"].iloc[0], "is_total": rows["is_total"].iloc[0]}
    return pd.DataFrame({"minute": np.arange(MINUTES), "users": users, "variance": spread * users}).assign(**series)


def current_counts(reports: DataFrame) -> DataFrame:
    """One row per ``site_id`` and ``window_start`` with the largest ``users`` reported: counts are only revised upwards.

    Rows that lack one of the three are skipped; further columns are ignored.
    """
    rows = reports.select("site_id", "window_start", "users").dropna()
    return rows.groupBy("site_id", "window_start").agg(F.max("users").alias("users"))


def last_day(reports: DataFrame) -> dt.date | None:
    """UTC date of the newest report, or None without reports."""
    newest = reports.select("site_id", "window_start", "users").dropna().agg(F.unix_seconds(F.max("window_start"))).first()[0]
    return None if newest is None else dt.date(1970, 1, 1) + dt.timedelta(days=newest // DAY)


def forecast_site_week(reports: DataFrame, history_weeks: int = 8, first_day: dt.date | None = None) -> DataFrame:
    """Users per minute of every site for the seven days from ``first_day`` on (UTC).

    ``reports`` holds ``site_id, window_start, users``; a minute without a row had no users.  By
    default the forecast begins on the day after the newest report.  Only reports of the
    ``history_weeks`` weeks before it are used.  Returns ``site_id, window_start, window_end``
    and ``forecast_users``, 10,080 rows a site; rows with a null ``site_id`` hold the sum of all
    sites.  Sites without a report in those weeks have no rows.
    """
    if first_day is None:
        newest = last_day(reports)
        first_day = (newest or dt.date(1970, 1, 1)) + dt.timedelta(days=1)
    begin = (first_day - dt.date(1970, 1, 1)).days * DAY
    since = begin - history_weeks * 7 * DAY
    used = reports.where((F.col("window_start") >= F.timestamp_seconds(F.lit(since))) & (F.col("window_start") < F.timestamp_seconds(F.lit(begin))))
    quarter = F.floor((F.unix_seconds("window_start") - since) / QUARTER)
    sites = current_counts(used).groupBy("site_id", quarter.alias("quarter")).agg(F.sum("users").alias("users"))
    sites = reliable_checkpoint(sites.withColumn("is_total", F.lit(False)))
    total = sites.groupBy("quarter").agg(F.sum("users").alias("users"))
    total = total.select(F.lit(0).cast("long").alias("site_id"), "quarter", "users", F.lit(True).alias("is_total"))
    series = sites.unionByName(total).select(
        "site_id",
        "is_total",
        F.floor(F.col("quarter") / SLOTS).cast("int").alias("week"),
        (F.col("quarter") % SLOTS).cast("int").alias("slot"),
        "users",
        F.lit(history_weeks).alias("weeks"),
    )
    schema = "minute int, users double, variance double, site_id long, is_total boolean"
    fitted = reliable_checkpoint(series.groupBy("site_id", "is_total").applyInPandas(_forecast, schema))

    # One row for each minute of a week, so it is small enough to send everywhere.
    over = fitted.groupBy("minute").agg(
        F.sum(F.when(F.col("is_total"), F.col("users")).otherwise(-F.col("users"))).alias("missing"),
        F.sum("variance").alias("all_variance"),
    )
    share = F.when(F.col("all_variance") > 0, F.col("variance") / F.col("all_variance")).otherwise(0.0)
    agreed = fitted.where(~F.col("is_total")).join(F.broadcast(over), "minute")
    agreed = agreed.select("site_id", "minute", F.greatest(F.col("users") + share * F.col("missing"), F.lit(0.0)).alias("forecast_users"))
    summed = agreed.groupBy("minute").agg(F.sum("forecast_users").alias("forecast_users"))
    start = F.lit(begin) + F.col("minute") * 60
    return agreed.unionByName(summed.withColumn("site_id", F.lit(None).cast("long"))).select(
        "site_id",
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + 60).alias("window_end"),
        "forecast_users",
    )


def site_forecast_errors(reports: DataFrame, history_weeks: int = 8) -> DataFrame:
    """How far forecasts of the newest seven days are off, made without having seen them.

    One row per site, and one with a null ``site_id`` for the sum of all: ``minutes``, the mean
    distance from the true users a minute of the forecast (``forecast_error``) and of
    simply repeating the week before (``last_week_error``).
    """
    newest = last_day(reports) or dt.date(1970, 1, 7)
    first_day = newest - dt.timedelta(days=6)
    forecast = forecast_site_week(reports, history_weeks, first_day)
    begin = (first_day - dt.date(1970, 1, 1)).days * DAY
    counts = current_counts(reports.where(F.col("window_start") >= F.timestamp_seconds(F.lit(begin - 7 * DAY))))
    counts = counts.groupBy("window_start", "site_id").agg(F.sum("users").alias("users"))
    counts = counts.unionByName(counts.groupBy("window_start").agg(F.sum("users").alias("users")).withColumn("site_id", F.lit(None).cast("long")))
    at = F.unix_seconds("window_start")
    earlier = at < begin
    pairs = counts.groupBy("site_id", F.when(earlier, at + 7 * DAY).otherwise(at).alias("second")).agg(
        F.sum(F.when(~earlier, F.col("users"))).alias("users"), F.sum(F.when(earlier, F.col("users"))).alias("last_week")
    )
    forecast = forecast.select(F.col("site_id").alias("site"), F.unix_seconds("window_start").alias("at"), "forecast_users")
    joined = forecast.join(pairs, F.col("site").eqNullSafe(F.col("site_id")) & (F.col("at") == F.col("second")), "left").fillna(0, ["users", "last_week"])
    return joined.groupBy(F.col("site").alias("site_id")).agg(
        F.count("*").alias("minutes"),
        F.avg(F.abs(F.col("forecast_users") - F.col("users"))).alias("forecast_error"),
        F.avg(F.abs(F.col("last_week") - F.col("users"))).alias("last_week_error"),
    )
