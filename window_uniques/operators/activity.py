"""Activity and input-quality measures derived from frames and window counts.

Every per-user or per-window measure is computed by nested
pre-aggregations (message -> frame -> user -> group), so hot users and
busy windows are collapsed map-side before each shuffle.  Running totals
over days use a distributed prefix sum, and calendars come from a
distributed ``range``, so no step gathers rows into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from window_uniques.functions import time as TM
from window_uniques.operators.counts import WINDOW, distinct_count
from window_uniques.operators.sequence import running_offsets
from window_uniques.operators.windows import tumble
from window_uniques.session import reliable_checkpoint

MINUTES_PER_DAY = 1440


def utc_day_of_timestamp(col) -> F.Column:
    """UTC date of a TIMESTAMP (independent of the session time zone)."""
    return TM.utc_date(F.unix_seconds(F.col(col) if isinstance(col, str) else col))


def peak_window_per_day(counts: DataFrame) -> DataFrame:
    """Per UTC day, the window with most users; ties go to the earliest window."""
    best = F.max(F.struct(F.col("users"), (-F.unix_seconds("window_start")).alias("_neg")))
    return (
        counts.withColumn("day", utc_day_of_timestamp("window_start"))
        .groupBy("day")
        .agg(best.alias("_b"))
        .select(
            "day",
            F.timestamp_seconds(-F.col("_b._neg")).alias("window_start"),
            F.col("_b.users").alias("users"),
        )
    )


def top_uids_by_frames(frames: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` uids with most distinct seconds; ties by uid in byte order."""
    per_minute = (
        frames.select("uid", "ts")
        .dropDuplicates()
        .withColumn("_minute", TM.window_start_seconds(F.col("ts"), 60))
        .groupBy("uid", "_minute")
        .agg(F.count(F.lit(1)).alias("_f"))
    )
    per_uid = per_minute.groupBy("uid").agg(
        F.sum("_f").cast("long").alias("frames"), F.count(F.lit(1)).alias("minutes")
    )
    top = per_uid.orderBy(F.col("frames").desc(), F.col("uid").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("frames").desc(), F.col("uid").asc()))
    return top.select(rank.cast("int").alias("rank"), "uid", "frames", "minutes")


def first_day_per_user(frames: DataFrame) -> DataFrame:
    return frames.groupBy("uid").agg(F.min("ts").alias("_first")).select(
        "uid", TM.utc_date(F.col("_first")).alias("day")
    )


def new_users_per_day(frames: DataFrame) -> DataFrame:
    """Users whose earliest valid frame falls on each UTC day."""
    return first_day_per_user(frames).groupBy("day").agg(F.count(F.lit(1)).alias("new_users"))


def cumulative_users_per_day(frames: DataFrame) -> DataFrame:
    """Distinct users seen up to and including each UTC day with frames.

    One pass over the frames: they are reduced to distinct (uid, day) pairs,
    each pair learns its user's first day from a window over that user's days
    (at most one row per day, whatever the user's volume), and each day
    counts the users it introduces.  The running total over days is a
    distributed prefix sum (``running_offsets``), so no step gathers the
    days into one task.
    """
    per_user_day = frames.select("uid", TM.utc_date(F.col("ts")).alias("day")).dropDuplicates()
    first = F.min("day").over(Window.partitionBy("uid"))
    per_day = (
        per_user_day.withColumn("_first", first)
        .groupBy("day")
        .agg(F.count(F.when(F.col("day") == F.col("_first"), True)).alias("new_users"))
    )
    before = running_offsets(per_day, "day", "new_users", "_before")
    return before.select("day", (F.col("_before") + F.col("new_users")).cast("long").alias("users_to_date"))


def quiet_minutes_per_day(counts: DataFrame) -> DataFrame:
    """Per UTC day from the first to the last window, minutes with and without frames.

    The per-day table is frozen with a reliable checkpoint, its first and last
    day are read, and the calendar between them comes from a distributed
    ``range``; days without any window get 0 active minutes.
    """
    spark = counts.sparkSession
    active = reliable_checkpoint(
        counts.withColumn("day", utc_day_of_timestamp("window_start"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("active_minutes"))
    )
    span = active.agg(F.min(F.unix_date("day")).alias("lo"), F.max(F.unix_date("day")).alias("hi")).first()
    if span is None or span.lo is None:
        return active.select(
            "day",
            F.col("active_minutes").cast("long").alias("active_minutes"),
            F.lit(0).cast("long").alias("quiet_minutes"),
        ).limit(0)
    calendar = spark.range(span.lo, span.hi + 1).select(F.date_from_unix_date(F.col("id").cast("int")).alias("day"))
    return (
        calendar.join(active, "day", "left")
        .fillna(0, ["active_minutes"])
        .select(
            "day",
            F.col("active_minutes").cast("long").alias("active_minutes"),
            (F.lit(MINUTES_PER_DAY) - F.col("active_minutes")).cast("long").alias("quiet_minutes"),
        )
    )


def arrival_delay_seconds() -> F.Column:
    """Arrival time minus event second, in seconds with fraction."""
    return F.unix_micros("timestamp") / F.lit(1_000_000.0) - F.col("ts")


def arrival_delay_per_day(messages: DataFrame, late_after=120, very_late_after=86400) -> DataFrame:
    """Per event day: valid messages, those over 2 minutes and over a day late, max delay.

    ``messages`` must hold one row per distinct valid message.
    """
    delay = arrival_delay_seconds()
    return (
        messages.select(TM.utc_date(F.col("ts")).alias("day"), delay.alias("_d"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("_d") > late_after, True)).alias("over_2min"),
            F.count(F.when(F.col("_d") > very_late_after, True)).alias("over_1day"),
            F.max("_d").cast("double").alias("max_delay_seconds"),
        )
    )


def duplicate_frames_per_day(messages: DataFrame) -> DataFrame:
    """Per event day: distinct valid messages, distinct (uid, ts) frames and repeats.

    ``messages`` must hold one row per distinct valid message.
    """
    per_frame = (
        messages.select(TM.utc_date(F.col("ts")).alias("day"), "uid", "ts")
        .groupBy("day", "uid", "ts")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    return per_frame.groupBy("day").agg(
        F.sum("_m").cast("long").alias("messages"),
        F.count(F.lit(1)).alias("frames"),
    ).withColumn("repeats", F.col("messages") - F.col("frames"))


def export_repeats_per_partition(messages: DataFrame) -> DataFrame:
    """Per topic partition: stored rows, distinct offsets, repeats and offset gaps."""
    per_offset = messages.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
        .select(
            "topic",
            "partition",
            "rows",
            "messages",
            (F.col("rows") - F.col("messages")).alias("repeated_rows"),
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("offset_gaps"),
        )
    )


def _late_flag(lateness_seconds: int) -> F.Column:
    cutoff = F.unix_micros("window_end") + F.lit(lateness_seconds * 1_000_000)
    return F.unix_micros("timestamp") > cutoff


def late_frames_per_window(messages: DataFrame, size="60 seconds", lateness_seconds: int = 120) -> DataFrame:
    """Per window: valid messages that arrived after window end + lateness, and their users.

    ``messages`` must hold one row per distinct valid message.
    """
    late = tumble(messages, size).filter(_late_flag(lateness_seconds))
    per_user = late.groupBy(*WINDOW, "uid").agg(F.count(F.lit(1)).alias("_m"))
    return per_user.groupBy(*WINDOW).agg(
        F.sum("_m").cast("long").alias("late_messages"),
        F.count(F.lit(1)).alias("late_users"),
    )


def users_on_time_per_window(frames: DataFrame, size="60 seconds", lateness_seconds: int = 120) -> DataFrame:
    """Distinct users per window among frames that arrived by window end + lateness."""
    on_time = tumble(frames, size).filter(~_late_flag(lateness_seconds))
    return distinct_count(on_time, WINDOW, ["uid"], "users")


def uid_variants(frames: DataFrame) -> DataFrame:
    """uids that differ only in letter case or surrounding white space.

    Such spellings (an upper-case hex id, a trailing space) are counted as
    different users; this lists every spelling of each affected canonical
    form (lower case, trimmed) with its distinct (uid, second) frames, so a
    data team can decide whether to merge them upstream.
    """
    canonical = F.lower(F.regexp_replace("uid", r"^\s+|\s+$", ""))
    per_spelling = (
        frames.select(canonical.alias("canonical"), "uid", "ts")
        .dropDuplicates()
        .groupBy("canonical", "uid")
        .agg(F.count(F.lit(1)).alias("frames"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return per_spelling.withColumn("_n", spellings).filter(F.col("_n") > 1).drop("_n")


def user_retention_by_week(frames: DataFrame) -> DataFrame:
    """Per cohort (users first seen in one Monday week) and week, how many were active.

    Frames are reduced to the weeks of each user first; a user's list of weeks is as
    long as the calendar at most, however many frames they sent.
    """
    week = TM.period_start_date(TM.utc_date(F.col("ts")), "week")
    per_user = frames.select("uid", week.alias("week")).groupBy("uid").agg(F.collect_set("week").alias("_weeks"))
    active = (
        per_user.select(F.array_min("_weeks").alias("cohort_week"), F.explode("_weeks").alias("week"))
        .groupBy("cohort_week", "week")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    first = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users")))
    return active.select(
        "cohort_week", "week", first.over(Window.partitionBy("cohort_week")).alias("cohort_users"), "active_users"
    )
