"""Batch jobs over archived log files (table ``log_lines``) and loader runs.

``log_lines`` holds the files line by line (file_path, line_no, value); a
trailing ``\\r`` in a value is the rest of a Windows line end.  The backfill
jobs decode each line exactly like a topic message and count the frames;
``backfill`` runs the same job over raw plain or gzip files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_uniques.functions import json_frames as J
from window_uniques.functions import time as TM
from window_uniques.operators import counts as C
from window_uniques.operators import frames as FR
from window_uniques.operators import loads as LD
from window_uniques.operators import reports as R
from window_uniques.operators import sequence as SQ
from window_uniques.sources.lines import lines_from_table, read_lines
from window_uniques.sources.messages import write_messages
from window_uniques.sources.tables import read_table, spread


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived lines (file_path, line_no, value) with line ends removed."""
    return lines_from_table(spread(read_table(spark, tables_dir, "log_lines")))


def _line_frames(lines: DataFrame) -> DataFrame:
    valid, _ = FR.validate_frames(FR.decode_frames(lines))
    return valid.drop("reject_reason")


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived lines holding at least one non-white-space character, unchanged."""
    return FR.drop_blank_lines(read_table(spark, tables_dir, "log_lines"))


def frames_per_archive_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, blank, other rejects, valid frames, users, event-time range.

    One pass: lines are first counted per (file, uid) -- rejected lines fall
    under a null uid -- so a busy file is spread by user, then per file.
    """
    decoded = FR.decode_frames(archive_lines(spark, tables_dir).select("file_path", "value"))
    reason = F.col("reject_reason")
    per_user = decoded.groupBy("file_path", "uid").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(reason == "blank", True)).alias("_blank"),
        F.count(F.when(reason.isNotNull() & (reason != "blank"), True)).alias("_rejected"),
        F.count(F.when(reason.isNull(), True)).alias("_valid"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    )
    return per_user.groupBy("file_path").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.sum("_blank").cast("long").alias("blank"),
        F.sum("_rejected").cast("long").alias("rejected"),
        F.sum("_valid").cast("long").alias("valid"),
        F.count("uid").alias("users"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )


def backfill_users_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per minute from the archived files."""
    return C.distinct_users_per_window(_line_frames(archive_lines(spark, tables_dir)), 60)


def backfill_frames_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (uid, second) frames per minute from the archived files."""
    return C.distinct_frames_per_window(_line_frames(archive_lines(spark, tables_dir)), 60)


def backfill_users_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per UTC day, Monday week, month and year from the archived files."""
    return C.distinct_users_per_periods(_line_frames(archive_lines(spark, tables_dir)))


def users_per_day_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per UTC day over the topic and the archived files together."""
    topic = _line_frames(spread(read_table(spark, tables_dir, "frame_messages").select("value")))
    files = _line_frames(archive_lines(spark, tables_dir).select("value"))
    both = topic.select("uid", "ts").unionByName(files.select("uid", "ts"))
    return C.distinct_users_per_period(both, "day")


def archive_gaps_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and UTC day: its distinct users, and those that the topic does not have on that day.

    Loading the whole file would raise the day's users by ``missing_users``.
    """
    day = TM.utc_date(F.col("ts")).alias("day")
    topic = _line_frames(spread(read_table(spark, tables_dir, "frame_messages").select("value"))).select("uid", day).dropDuplicates()
    files = _line_frames(archive_lines(spark, tables_dir)).select("file_path", "uid", day).dropDuplicates()
    met = files.join(topic.withColumn("landed", F.lit(True)), ["uid", "day"], "left")
    return met.groupBy("file_path", "day").agg(F.count("*").alias("users"), F.count(F.when(F.col("landed").isNull(), 1)).alias("missing_users"))


def load_messages(lines: DataFrame, drop_blank: bool = False) -> DataFrame:
    """Loader messages: per file, key = position among the lines sent, value = the line."""
    if not drop_blank:
        return lines.select("file_path", F.col("line_no").cast("string").alias("key"), "value")
    kept = lines.withColumn("_keep", ~J.is_blank(F.col("value")))
    numbered = SQ.positions_within(kept, "file_path", "line_no", "_keep", out="_pos")
    return numbered.filter("_keep").select(
        "file_path", F.col("_pos").cast("string").alias("key"), "value"
    )


def load_log_files(spark: SparkSession, tables_dir: str, drop_blank: bool = False) -> DataFrame:
    """Every archived file as keyed messages, one per line, keyed by line number."""
    return load_messages(archive_lines(spark, tables_dir), drop_blank)


def number_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived line keyed by its position over all files in path order."""
    return SQ.number_lines(archive_lines(spark, tables_dir))


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loader run and line of its file: copies landed, status and first position."""
    return LD.delivery_report(*_load_inputs(spark, tables_dir))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loader run: file lines, delivered, duplicated, missing and landed messages."""
    return LD.load_summary(*_load_inputs(spark, tables_dir))


def resend_missing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines no run delivered, as messages for each run's topic."""
    return LD.resend_missing_lines(*_load_inputs(spark, tables_dir))


def load_impact_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loader run and event day whose distinct users it raised: the counts before and after."""
    messages = read_table(spark, tables_dir, "frame_messages").select("topic", "key", "value", "timestamp")
    return LD.load_impact_per_day(read_table(spark, tables_dir, "loads"), _line_frames(spread(messages)))


def _load_inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "loads"),
        archive_lines(spark, tables_dir),
        read_table(spark, tables_dir, "frame_messages"),
    )


def backfill(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    measure: str = "users",
    size="60 seconds",
) -> DataFrame:
    """Backfill job over raw log files: counts, report messages and quarantine.

    Reads plain or gzip JSON-lines files under ``input_path`` (failing on a
    missing or empty input) and decodes every line once into
    ``<output_path>/decoded`` (file, line number, ``uid``, ``ts``, reason;
    the raw line only for rejects).  From that table it writes the rejected
    lines to ``<output_path>/quarantine``, the counts to
    ``<output_path>/counts`` and the report messages to
    ``<output_path>/reports``, and returns the counts table as written.  The
    output folders must not exist yet.
    """
    if measure not in ("users", "frames"):
        raise ValueError("measure must be 'users' or 'frames'")
    lines = SQ.with_line_numbers(read_lines(spark, input_path))
    decoded = FR.decode_frames(lines)
    rejected = F.col("reject_reason").isNotNull()
    decoded.select(
        "file_path", "line_no", "uid", "ts", "reject_reason", F.when(rejected, F.col("value")).alias("value")
    ).write.parquet(f"{output_path}/decoded")
    table = spark.read.parquet(f"{output_path}/decoded")
    table.filter(rejected).select("file_path", "line_no", "value", "reject_reason").write.parquet(
        f"{output_path}/quarantine"
    )
    frames = table.filter(~rejected).select("uid", "ts")
    if measure == "users":
        counts = C.distinct_users_per_window(frames, size)
    else:
        counts = C.distinct_frames_per_window(frames, size)
    counts.write.parquet(f"{output_path}/counts")
    written = spark.read.parquet(f"{output_path}/counts")
    R.render_report(written).write.parquet(f"{output_path}/reports")
    return written


def load_files(
    spark: SparkSession,
    input_path: str,
    format: str = "kafka",
    path: str | None = None,
    drop_blank: bool = False,
    **options,
) -> DataFrame:
    """Loader job: send every line of every file under ``input_path`` as a keyed message.

    Keys are line numbers from 1 per file (renumbered without gaps when
    ``drop_blank``); values are the lines without their line end.  Writes to
    a Kafka topic (``format="kafka"``, pass ``topic``) or a message folder
    (``path``).  A missing or empty input, or any failed send, raises instead
    of reporting success.  Returns the messages that were sent.
    """
    lines = SQ.with_line_numbers(read_lines(spark, input_path))
    messages = load_messages(lines, drop_blank)
    write_messages(messages, format, path, mode="errorifexists", **options)
    return messages


def resend(spark: SparkSession, tables_dir: str, format: str = "kafka", path: str | None = None, **options) -> DataFrame:
    """Send again every line that no run delivered, to the run's topic; returns what was sent.

    With Kafka the destination topic comes from each row (``topic``
    column); with a folder they land in ``<path>/topic=<topic>``.
    """
    missing = resend_missing_lines(spark, tables_dir)
    if format == "kafka":
        opts = {"kafka.bootstrap.servers": "localhost:9092"}
        opts.update(options)
        missing.select("topic", "key", "value").write.format("kafka").options(**opts).save()
    else:
        sent = missing.select("topic", "key", "value").write.mode("errorifexists").partitionBy("topic")
        sent.format(format).options(**options).save(path)
    return missing
