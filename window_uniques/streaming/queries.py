"""Ready-made streaming jobs over the log-frame topic export.

Each function reads ``frame_messages`` as a file stream with the declared
message schema, runs the job until everything available has been processed
(``availableNow``), and returns the current result read back from the
job's changelog.  Work folders (checkpoints, changelog, quarantine, report
messages) are created under the session's shared checkpoint folder.

Console printing is switched off in these jobs because they return the
table they computed; ``fan_out_reports`` keeps it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_uniques.operators import frames as FR
from window_uniques.plans import topic
from window_uniques.session import work_path
from window_uniques.sources.messages import read_messages, write_console, write_messages
from window_uniques.streaming import jobs as J

AVAILABLE_NOW = {"availableNow": True}


def topic_stream(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """``frame_messages`` read as a stream of messages, be the export one file or a folder of files.

    Spark streams a single file only when its path is a pattern, hence the braces.
    """
    path = f"{tables_dir.rstrip('/')}/{{frame_messages.parquet}}"
    return read_messages(spark, "parquet", streaming=True, path=path, **options)


def _run_to_end(spark: SparkSession, tables_dir: str, purpose: str, **kwargs) -> J.PipelineRun:
    run = J.run_pipeline(
        topic_stream(spark, tables_dir),
        work_path(spark, purpose),
        trigger=AVAILABLE_NOW,
        **{"console": False, **kwargs},
    )
    run.await_termination()
    return run


def stream_users_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming exact distinct users per minute; the final table of revisions."""
    run = _run_to_end(spark, tables_dir, "stream-users-per-minute", measure="users")
    return J.latest_counts(J.read_changelog(spark, run), ["window_start", "window_end"]).select(
        "window_start", "window_end", "users"
    )


def stream_frames_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming distinct (uid, second) frames per minute."""
    run = _run_to_end(spark, tables_dir, "stream-frames-per-minute", measure="frames")
    return J.latest_counts(J.read_changelog(spark, run), ["window_start", "window_end"]).select(
        "window_start", "window_end", "users"
    )


def stream_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming exact distinct users per UTC day; the final table of revisions."""
    run = _run_to_end(spark, tables_dir, "stream-users-per-day", period="day")
    return J.latest_counts(J.read_changelog(spark, run), ["period_start"]).select("period_start", "users")


def stream_users_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming exact distinct users per UTC month; the final table of revisions."""
    run = _run_to_end(spark, tables_dir, "stream-users-per-month", period="month")
    return J.latest_counts(J.read_changelog(spark, run), ["period_start"]).select("period_start", "users")


def stream_users_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming exact distinct users per UTC Monday week; the final table of revisions."""
    run = _run_to_end(spark, tables_dir, "stream-users-per-week", period="week")
    return J.latest_counts(J.read_changelog(spark, run), ["period_start"]).select("period_start", "users")


def stream_users_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming exact distinct users per UTC year; the final table of revisions."""
    run = _run_to_end(spark, tables_dir, "stream-users-per-year", period="year")
    return J.latest_counts(J.read_changelog(spark, run), ["period_start"]).select("period_start", "users")


def count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current per-minute counts read back from the changelog, with revision counts."""
    run = _run_to_end(spark, tables_dir, "count-changelog", measure="users")
    return J.latest_counts(J.read_changelog(spark, run), ["window_start", "window_end"])


def stream_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming count of distinct rejected messages per reason, with a quarantine sink."""
    J._use_rocksdb(spark)
    folder = J.run_folder(spark, work_path(spark, "stream-reject-counts"))
    decoded, started = J.decoded_stream(topic_stream(spark, tables_dir), folder, AVAILABLE_NOW)
    rejected = decoded.filter(F.col("reject_reason").isNotNull())
    quarantine = J.start_query(
        spark,
        rejected.dropDuplicates(list(FR.MESSAGE_ID))
        .writeStream.format("parquet")
        .option("path", f"{folder}/quarantine")
        .option("checkpointLocation", f"{folder}/checkpoint-quarantine")
        .trigger(**AVAILABLE_NOW),
    )
    counts = J.fan_out(
        J.stream_reject_counts(rejected),
        f"{folder}/checkpoint-counts",
        changelog=f"{folder}/changelog",
        console=False,
        trigger=AVAILABLE_NOW,
    )
    for q in [*started, quarantine, counts]:
        q.awaitTermination()
    changelog = spark.read.parquet(f"{folder}/changelog")
    return J.latest_counts(changelog, ["reject_reason"], "messages").select("reject_reason", "messages")


def fan_out_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report messages sent to console and report folder from one computation.

    Returns the current message per window as the report sink received it.
    """
    run = _run_to_end(spark, tables_dir, "fan-out-reports", measure="users", console=True)
    sent = J.read_reports(spark, run)
    return sent.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))


def console_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print every per-minute report value to standard output; returns the values."""
    return write_console(topic.render_reports(spark, tables_dir))


def write_messages_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the topic's key/value messages to a message folder and read them back."""
    path = work_path(spark, "messages")
    write_messages(topic.read_topic_messages(spark, tables_dir), "parquet", path, mode="errorifexists")
    return spark.read.schema("key string, value string").parquet(path)
