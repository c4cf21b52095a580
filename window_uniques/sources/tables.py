"""Declared schemas of the input tables and a reader that never infers.

* ``frame_messages`` -- the log-frame topic exported to a table, one row per
  delivered message (at least once, so a message may appear twice).
* ``log_lines``      -- archived JSON-lines log files, one row per line.
* ``loads``          -- runs of the file-to-topic loader.
* ``legacy_reports`` -- the report topic of the previous counting system.
* ``site_minutes``   -- distinct users per minute, as reported for each of several sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FRAME_MESSAGES = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

LOADS = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

LEGACY_REPORTS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

SITE_MINUTES = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("users", T.LongType()),
    ]
)

SCHEMAS = {
    "frame_messages": FRAME_MESSAGES,
    "log_lines": LOG_LINES,
    "loads": LOADS,
    "legacy_reports": LEGACY_REPORTS,
    "site_minutes": SITE_MINUTES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that would keep only a few cores busy.

    Parquet is split by row group, so a small table written as one row group
    is read by one task, and every expensive per-row step after it (the
    JSON parse) would run on one core.  Only when the scan has fewer than a
    quarter as many partitions as the cluster has cores are its rows dealt
    round-robin into one partition a core; larger inputs
    already have enough splits and are returned unchanged, without a
    shuffle.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df  # no access to the physical partitioning (e.g. a remote session)
    if partitions * 4 > parallelism:
        return df
    return df.repartition(parallelism)
