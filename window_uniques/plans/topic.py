"""Batch jobs over the log-frame topic export (table ``frame_messages``).

The export delivers messages at least once: rows equal in (topic,
partition, offset) are one message.  Distinct-user and distinct-frame counts
are unaffected by repeats, so they skip the message dedup; measures that count
messages drop repeats on the message id after decoding, when only a few narrow
columns are left to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_uniques.functions import time as TM
from window_uniques.operators import activity as A
from window_uniques.operators import counts as C
from window_uniques.operators import frames as FR
from window_uniques.operators import heavy as H
from window_uniques.operators import lateness as L
from window_uniques.operators import reports as R
from window_uniques.operators.trailing import distinct_users_trailing
from window_uniques.operators.windows import tumble
from window_uniques.sources.tables import read_table, spread

ID = list(FR.MESSAGE_ID)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "frame_messages")


def _valid(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Valid frames (one row per delivered row; repeats harmless for distinct counts)."""
    msgs = spread(_messages(spark, tables_dir).select("value", *extra))
    valid, _ = FR.validate_frames(FR.decode_frames(msgs))
    return valid.drop("reject_reason", "value")


def topic_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``uid`` and ``ts`` of every valid frame; repeated messages are kept."""
    return _valid(spark, tables_dir).select("uid", "ts")


def arrived_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``uid``, ``ts`` and arrival ``timestamp`` of every valid frame; repeated messages are kept."""
    return _valid(spark, tables_dir, "timestamp").select("uid", "ts", "timestamp")


def _valid_messages(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Valid frames, one row per distinct message."""
    return FR.distinct_messages(_valid(spark, tables_dir, *ID, *extra))


# --- reading and decoding -------------------------------------------------


def read_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message once, as key/value text with partition, offset and arrival time."""
    msgs = _messages(spark, tables_dir).select("key", "value", *ID, "timestamp")
    return FR.distinct_messages(msgs)


def decode_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message decoded to uid and ts, with its reject reason."""
    decoded = FR.decode_frames(spread(_messages(spark, tables_dir).select("value", *ID)))
    return FR.distinct_messages(decoded.select(*ID, "uid", "ts", "reject_reason"))


def valid_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countable frames with their event time from the payload second."""
    return FR.with_event_time(_valid_messages(spark, tables_dir)).select(
        *ID, "uid", "ts", "event_time"
    )


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that is not a countable frame, raw, with the reason."""
    msgs = spread(_messages(spark, tables_dir).select("key", "value", *ID, "timestamp"))
    _, rejected = FR.validate_frames(FR.decode_frames(msgs))
    return FR.distinct_messages(
        rejected.select(*ID, "key", "value", "timestamp", "reject_reason")
    )


def reject_reasons_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per UTC arrival day and reason."""
    rejects = quarantine_rejects(spark, tables_dir)
    return (
        rejects.select(A.utc_day_of_timestamp("timestamp").alias("arrival_date"), "reject_reason")
        .groupBy("arrival_date", "reject_reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def dedup_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First message per (uid, second) by arrival time, then partition, then offset."""
    valid = _valid(spark, tables_dir, "timestamp", *ID)
    return FR.dedup_frames(valid, order_by=("timestamp", "partition", "offset")).select(
        "uid", "ts", "topic", "partition", "offset"
    )


def tumble_frames(spark: SparkSession, tables_dir: str, size_seconds: int = 60) -> DataFrame:
    """Every valid frame with its tumbling window."""
    return tumble(_valid_messages(spark, tables_dir), size_seconds).select(
        *ID, "uid", "ts", "window_start", "window_end"
    )


# --- per-window counts ----------------------------------------------------


def rows_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid messages per minute, retried values included."""
    return C.messages_per_window(_valid(spark, tables_dir, *ID), 60)


def frames_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (uid, second) pairs per minute."""
    return C.distinct_frames_per_window(_valid(spark, tables_dir), 60)


def users_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per one-minute event-time window."""
    return C.distinct_users_per_window(_valid(spark, tables_dir), 60)


def minute_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, frames and users per minute side by side."""
    return C.window_measures(_valid(spark, tables_dir, *ID), 60)


def users_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per one-hour window."""
    return C.distinct_users_per_window(_valid(spark, tables_dir), 3600)


def users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per UTC calendar day."""
    return C.distinct_users_per_period(_valid(spark, tables_dir), "day")


def users_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per UTC week starting Monday."""
    return C.distinct_users_per_period(_valid(spark, tables_dir), "week")


def users_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per UTC calendar month."""
    return C.distinct_users_per_period(_valid(spark, tables_dir), "month")


def users_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per UTC calendar year."""
    return C.distinct_users_per_period(_valid(spark, tables_dir), "year")


def users_per_period_belgrade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, week, month and year counts in Europe/Belgrade local time."""
    return C.distinct_users_per_periods(_valid(spark, tables_dir), tz="Europe/Belgrade")


def users_all_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute, day, week, month and year counts in UTC, from one pass."""
    return C.users_at_all_granularities(_valid(spark, tables_dir))


def total_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: distinct valid messages, distinct (uid, second) frames, distinct users."""
    per_frame = (
        _valid_messages(spark, tables_dir)
        .groupBy("uid", "ts")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    per_user = per_frame.groupBy("uid").agg(F.sum("_m").alias("_m"), F.count(F.lit(1)).alias("_f"))
    return per_user.agg(
        F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("messages"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("frames"),
        F.count(F.lit(1)).alias("users"),
    )


# --- approximate counts -----------------------------------------------------


def approx_users_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per one-minute window (bounded memory)."""
    return C.approx_users(tumble(_valid(spark, tables_dir), 60), C.WINDOW)


def approx_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day (bounded memory)."""
    frames = _valid(spark, tables_dir).withColumn("period_start", TM.utc_date(F.col("ts")))
    return C.approx_users(frames, ["period_start"])


def approx_users_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per UTC month (bounded memory)."""
    frames = _valid(spark, tables_dir).withColumn(
        "period_start", F.trunc(TM.utc_date(F.col("ts")), "month")
    )
    return C.approx_users(frames, ["period_start"])


def approx_total_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users over the whole topic, one row."""
    frames = _valid(spark, tables_dir)
    return frames.agg(F.theta_sketch_estimate(C.sketch_users(14)).cast("double").alias("users"))


# --- activity ---------------------------------------------------------------


def peak_minute_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the minute with the most distinct users (earliest on ties)."""
    return A.peak_window_per_day(users_per_minute(spark, tables_dir))


def top_uids_by_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 uids with the most distinct seconds, with the minutes they appear in."""
    return A.top_uids_by_frames(_valid(spark, tables_dir), 20)


def uid_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of the same uid up to case and surrounding white space."""
    return A.uid_variants(_valid(spark, tables_dir))


def new_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose first valid frame falls on each UTC day."""
    return A.new_users_per_day(_valid(spark, tables_dir))


def cumulative_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users seen up to and including each UTC day with frames."""
    return A.cumulative_users_per_day(_valid(spark, tables_dir))


def user_retention_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each week's first-time users are active in that week and every later one."""
    return A.user_retention_by_week(_valid(spark, tables_dir))


def users_last_24_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every minute, the distinct users of the 24 hours before it."""
    return distinct_users_trailing(topic_frames(spark, tables_dir))


def heavy_senders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with over 1 % of a day's frames, from one bounded summary for each day and topic partition."""
    return H.heavy_senders(H.merge_senders(H.summarise_senders(_valid_messages(spark, tables_dir), "partition")))


def quiet_minutes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day from the first to the last, minutes with and without frames."""
    return A.quiet_minutes_per_day(users_per_minute(spark, tables_dir))


def arrival_delay_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: messages, those over two minutes and over a day late, largest delay."""
    return A.arrival_delay_per_day(_valid_messages(spark, tables_dir, "timestamp"))


def lateness_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest lateness bounds that keep 90, 99, 99.9 and 100 % of live and of loaded frames."""
    frames = _valid_messages(spark, tables_dir, "timestamp", "key")
    return L.lateness_needed(frames.select("ts", "timestamp", F.col("key").isNotNull().alias("loaded")), "loaded")


def duplicate_frames_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: distinct valid messages, distinct frames and repeats."""
    return A.duplicate_frames_per_day(_valid_messages(spark, tables_dir))


def export_repeats_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: stored rows, distinct offsets, repeats and offset gaps."""
    return A.export_repeats_per_partition(_messages(spark, tables_dir).select(*ID))


def late_frames_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute: messages and users that arrived over two minutes after the window closed."""
    return A.late_frames_per_window(_valid_messages(spark, tables_dir, "timestamp"), 60, 120)


def users_per_minute_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per minute among frames that arrived by window end + two minutes."""
    return A.users_on_time_per_window(_valid(spark, tables_dir, "timestamp"), 60, 120)


# --- reports ----------------------------------------------------------------


def window_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts labelled with the millisecond-of-day suffix."""
    return R.label_windows(users_per_minute(spark, tables_dir), millis_of_day=True)


def window_labels_short(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts labelled without the millisecond suffix."""
    return R.label_windows(users_per_minute(spark, tables_dir), millis_of_day=False)


def render_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts as report messages (key and JSON value)."""
    return R.render_report(users_per_minute(spark, tables_dir))


# --- models -------------------------------------------------------------------


def detect_anomalous_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes far from their weekday-and-hour baseline of distinct users."""
    from window_uniques.operators.models import detect_anomalous_minutes as detect

    return detect(users_per_minute(spark, tables_dir))


def forecast_users_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per minute for the next day, from the same weekday in past weeks."""
    from window_uniques.operators.models import forecast_next_day

    return forecast_next_day(users_per_minute(spark, tables_dir))


# --- jobs that write -----------------------------------------------------------


def write_quarantine(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Write every rejected topic message, raw and with its reason, to ``output_path``.

    The folder must not exist yet; returns the quarantine table as written.
    """
    quarantine_rejects(spark, tables_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def write_frames_table(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Decode the topic once into a narrow table that many reports can share.

    One row per distinct message: ids, arrival ``timestamp``, ``uid``, ``ts``
    and ``reject_reason`` (raw key and value only for rejected messages),
    partitioned by ``day``, the UTC date of ``ts`` (null for rejects), so a
    report over a date range reads only its days.  Each task writes the days
    it holds; no day is funnelled into one task.  The folder must not exist
    yet; returns the table as written.  The count operators take its valid
    rows (``reject_reason IS NULL``) directly.
    """
    msgs = spread(_messages(spark, tables_dir).select("key", "value", *ID, "timestamp"))
    decoded = FR.decode_frames(msgs)
    rejected = F.col("reject_reason").isNotNull()
    narrow = FR.distinct_messages(
        decoded.select(
            *ID,
            "timestamp",
            "uid",
            "ts",
            "reject_reason",
            F.when(rejected, F.col("key")).alias("key"),
            F.when(rejected, F.col("value")).alias("value"),
        )
    ).withColumn("day", TM.utc_date(F.col("ts")))
    narrow.sortWithinPartitions("day").write.partitionBy("day").parquet(output_path)
    return spark.read.parquet(output_path)
