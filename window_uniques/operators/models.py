"""Seasonal models over per-minute distinct-user counts.

Traffic has daily and weekly cycles.  Both models work on the per-minute
count table, densified to every minute between the first and last day with
traffic, so outages count as 0 users, be they minutes or whole days.  Gaps of more than
four weeks stay out, and so do single days between such gaps: they come from stray
frames with a wrong date.

* ``detect_anomalous_minutes`` -- a robust baseline per (weekday, hour):
  the median of the per-minute counts in that slot and their median absolute
  deviation.  A minute is flagged when it lies more than ``threshold`` robust
  deviations above ('spike') or below ('drop') its slot's median.  Where a minute
  has too few users for that, whole hours are judged: the minutes below average of
  an hour with far fewer users than its slot has are drops too.
* ``forecast_next_day`` -- for each minute of the day after the last active
  day, the mean count of the same weekday and minute over those of the last
  ``weeks`` weeks that the history covers.

All statistics are grouped aggregations (partial before the shuffle); the
slot table has at most 7 x 24 rows and is broadcast on that bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from window_uniques.functions import time as TM
from window_uniques.session import reliable_checkpoint

MINUTES_PER_DAY = 1440
SLOTS = 7 * 24  # weekday x hour
LONGEST_GAP_DAYS = 28


def dense_minutes(counts: DataFrame) -> DataFrame:
    """Every minute of every UTC day from the first to the last with traffic, with ``users`` (0 when silent).

    The per-minute counts are frozen with a reliable checkpoint first: the
    models read them in several branches, which would otherwise each repeat
    the full scan and decode of the input.
    """
    counts = reliable_checkpoint(counts.select("window_start", "users"))
    active = counts.select(
        TM.utc_date(F.unix_seconds("window_start")).alias("day"),
        (F.pmod(F.unix_seconds("window_start"), F.lit(86400)) / 60).cast("int").alias("minute_of_day"),
        "users",
    )
    # One row per calendar day with traffic, whatever the size of the data.
    order = Window.orderBy("day")
    days = active.select("day").distinct().select("day", F.lead("day").over(order).alias("_next"), F.lag("day").over(order).alias("_last"))
    near = (F.datediff("_next", "day") <= LONGEST_GAP_DAYS) | (F.datediff("day", "_last") <= LONGEST_GAP_DAYS)
    days = days.filter(F.coalesce(near, F.col("_next").isNull() & F.col("_last").isNull()))
    covered = F.when(F.datediff("_next", "day") <= LONGEST_GAP_DAYS, F.date_sub("_next", 1)).otherwise(F.col("day"))
    days = days.select(F.explode(F.sequence("day", covered)).alias("day"))
    grid = days.select("day", F.explode(F.sequence(F.lit(0), F.lit(MINUTES_PER_DAY - 1))).alias("minute_of_day"))
    dense = grid.join(active, ["day", "minute_of_day"], "left").fillna(0, ["users"])
    start = F.unix_date("day").cast("long") * 86400 + F.col("minute_of_day").cast("long") * 60
    return dense.select(
        "day",
        "minute_of_day",
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + 60).alias("window_end"),
        F.dayofweek("day").alias("weekday"),
        (F.col("minute_of_day") / 60).cast("int").alias("hour"),
        F.col("users").cast("long").alias("users"),
    )


def detect_anomalous_minutes(counts: DataFrame, threshold: float = 5.0, min_scale: float = 1.0) -> DataFrame:
    """Minutes whose users depart from their (weekday, hour) baseline."""
    dense = reliable_checkpoint(dense_minutes(counts))
    # Exact medians: Spark keeps a count per distinct value, and per-minute
    # user counts take few distinct values, so the state per slot stays small.
    stats = dense.groupBy("weekday", "hour").agg(F.percentile("users", 0.5).alias("expected"))
    with_dev = dense.join(F.broadcast(stats), ["weekday", "hour"]).withColumn(
        "_absdev", F.abs(F.col("users") - F.col("expected"))
    )
    mad = with_dev.groupBy("weekday", "hour").agg(F.percentile("_absdev", 0.5).alias("_mad"))
    scored = with_dev.join(F.broadcast(mad), ["weekday", "hour"]).withColumn(
        "scale", F.greatest(F.col("_mad") * F.lit(1.4826), F.lit(min_scale))
    ).withColumn("score", (F.col("users") - F.col("expected")) / F.col("scale"))
    quiet = quiet_hours(dense, threshold).withColumnsRenamed({"score": "_hour_score", "expected": "_per_minute"})
    scored = scored.join(quiet, ["day", "hour"], "left")
    in_quiet = F.col("_hour_score").isNotNull() & (F.col("users") < F.col("_per_minute"))
    kind = F.when(F.col("score") > threshold, "spike").when((F.col("score") < -threshold) | in_quiet, "drop")
    return scored.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "window_start",
        "window_end",
        "users",
        F.col("expected").cast("double").alias("expected"),
        F.when(in_quiet, F.least("score", "_hour_score")).otherwise(F.col("score")).cast("double").alias("score"),
        "kind",
    )


def quiet_hours(dense: DataFrame, threshold: float) -> DataFrame:
    """Hours with far fewer users than usual: ``day, hour, expected`` (a minute) and ``score``.

    Independent visits scatter by the square root of the expected sum.  The scale is
    that, times how much wider sums of the same hour scatter on all weekdays.
    """
    hours = dense.groupBy("day", "weekday", "hour").agg(F.sum("users").alias("_sum"))
    usual = hours.groupBy("weekday", "hour").agg(F.percentile("_sum", 0.5).alias("_usual"))
    hours = hours.join(F.broadcast(usual), ["weekday", "hour"])
    hours = hours.withColumn("_chance", F.sqrt(F.greatest("_usual", F.lit(1))))
    off = F.abs(F.col("_sum") - F.col("_usual")) / F.col("_chance")
    spread = hours.groupBy("hour").agg(F.percentile(off, 0.5).alias("_wider"))
    scale = F.greatest(F.col("_wider") * F.lit(1.4826), F.lit(1.0)) * F.col("_chance")
    scored = hours.join(F.broadcast(spread), "hour").withColumn("score", (F.col("_sum") - F.col("_usual")) / scale)
    return scored.filter(F.col("score") < -threshold).select("day", "hour", (F.col("_usual") / 60).alias("expected"), "score")


def forecast_next_day(counts: DataFrame, weeks: int = 4) -> DataFrame:
    """Per-minute forecast of distinct users for the day after the last active day."""
    dense = reliable_checkpoint(dense_minutes(counts))
    last = dense.agg(F.max("day").alias("_last"))
    target = last.filter(F.col("_last").isNotNull()).select(F.date_add("_last", 1).alias("day"))
    history_days = target.select(
        "day",
        F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("_k"),
    ).select(F.col("day").alias("target_day"), F.date_sub("day", F.col("_k") * 7).alias("day"))
    history = dense.join(F.broadcast(history_days), "day")
    profile = history.groupBy("target_day", "minute_of_day").agg(
        F.avg("users").alias("forecast_users"),
        F.count(F.lit(1)).alias("history_days"),
    )
    grid = target.select(
        F.col("day").alias("target_day"),
        F.explode(F.sequence(F.lit(0), F.lit(MINUTES_PER_DAY - 1))).alias("minute_of_day"),
    )
    start = F.unix_date("target_day").cast("long") * 86400 + F.col("minute_of_day").cast("long") * 60
    return (
        grid.join(profile, ["target_day", "minute_of_day"], "left")
        .fillna(0, ["forecast_users", "history_days"])
        .select(
            F.timestamp_seconds(start).alias("window_start"),
            F.timestamp_seconds(start + 60).alias("window_end"),
            F.col("forecast_users").cast("double").alias("forecast_users"),
            F.col("history_days").cast("long").alias("history_days"),
        )
    )
