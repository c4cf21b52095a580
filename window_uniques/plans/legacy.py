"""Jobs over the report topic of the previous counting system (``legacy_reports``).

Each window was reported one or more times as its count was revised; the
latest usable revision is the current count.  ``reconcile_legacy_counts``
compares those counts with a recount of distinct (uid, second) frames from
the topic, which is what the previous system counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_uniques.operators import activity as A
from window_uniques.operators import frames as FR
from window_uniques.operators import reports as R
from window_uniques.operators.breaks import level_stretches
from window_uniques.plans import topic
from window_uniques.sources.tables import read_table


def parse_legacy_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct report message decoded, or flagged 'bad_key' / 'bad_value'."""
    reports = FR.distinct_messages(read_table(spark, tables_dir, "legacy_reports"))
    return R.parse_reports(reports).select(
        "partition", "offset", "timestamp", "defect", "window_start", "window_end", "users", "label"
    )


def legacy_latest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current count per window: the latest usable revision, and how many there were."""
    reports = FR.distinct_messages(read_table(spark, tables_dir, "legacy_reports"))
    return R.latest_report_counts(R.parse_reports(reports))


def reconcile_legacy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy current counts next to a recount of (uid, second) frames, window by window."""
    legacy = legacy_latest_counts(spark, tables_dir).select(
        "window_start", "window_end", F.col("users").alias("legacy_users")
    )
    recount = topic.frames_per_minute(spark, tables_dir).withColumnRenamed("users", "recount_users")
    return (
        legacy.join(recount, ["window_start", "window_end"], "left")
        .fillna(0, ["recount_users"])
        .select(
            "window_start",
            "window_end",
            "legacy_users",
            "recount_users",
            (F.col("legacy_users") == F.col("recount_users")).alias("agrees"),
        )
    )


def legacy_drift_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: legacy windows, how many agree with the recount, and by how much they differ."""
    rec = reconcile_legacy_counts(spark, tables_dir)
    diff = F.abs(F.col("legacy_users") - F.col("recount_users"))
    return (
        rec.withColumn("day", A.utc_day_of_timestamp("window_start"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.count(F.when(F.col("agrees"), True)).alias("agreeing"),
            F.max(diff).cast("long").alias("max_abs_diff"),
            F.sum(diff).cast("long").alias("total_abs_diff"),
        )
    )


def legacy_drift_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days over which the earlier counts are off from the recount by a steady mean."""
    rec = reconcile_legacy_counts(spark, tables_dir)
    daily = rec.groupBy(A.utc_day_of_timestamp("window_start").alias("day")).agg(F.avg(F.col("legacy_users") - F.col("recount_users")).alias("drift"))
    return level_stretches(daily)
