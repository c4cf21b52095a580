"""Archiving the topic as gzip log files per event day, before its retention deletes it.

Valid messages go to ``<archive>/lines/batch_id=N/day=D`` as JSON lines, whenever they
arrived; rejected ones to ``<archive>/rejected/batch_id=N`` with their reason.  The
stream's checkpoint lies in the archive too, so a later run adds only new messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from window_uniques.functions import time as TM
from window_uniques.operators import frames as FR
from window_uniques.session import work_path
from window_uniques.streaming import jobs as J
from window_uniques.streaming.queries import AVAILABLE_NOW, topic_stream


def archive_topic(messages: DataFrame, archive: str, trigger=None) -> StreamingQuery:
    """Write every distinct message of a stream to the archive once.

    Line breaks inside a value become spaces, which leaves its JSON meaning alone.
    Repeats of a message are recognised by its position, also in later batches, for which
    the stream's state keeps every position.
    """
    J._use_rocksdb(messages.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = FR.decode_frames(batch).persist()
        try:
            lines = decoded.filter(F.col("reject_reason").isNull()).select(
                TM.utc_date(F.col("ts")).alias("day"), F.translate("value", "\r\n", "  ").alias("value")
            )
            J.write_batch_once(
                lines.hint("rebalance", "day"), f"{archive}/lines/batch_id={batch_id}", "text",
                partition_by=["day"], compression="gzip",
            )
            rejected = decoded.filter(F.col("reject_reason").isNotNull())
            J.write_batch_once(
                rejected.select(*FR.MESSAGE_ID, "key", "value", "timestamp", "reject_reason"),
                f"{archive}/rejected/batch_id={batch_id}",
            )
        finally:
            decoded.unpersist()

    return J.start_query(
        messages.sparkSession,
        messages.dropDuplicates(list(FR.MESSAGE_ID))
        .writeStream.option("checkpointLocation", f"{archive}/checkpoint")
        .foreachBatch(write)
        .trigger(**(trigger or J.DEFAULT_TRIGGER)),
    )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Archived lines with the event day that they are filed under; none if no message was valid."""
    lines = spark.read.text(f"{archive}/lines")
    if "day" not in lines.columns:
        return spark.createDataFrame([], "day DATE, value STRING")
    return lines.select(F.col("day").cast("date").alias("day"), "value")


def archived_days(lines: DataFrame) -> DataFrame:
    """Per archived day: lines, distinct users, first and last event second."""
    per_user = FR.decode_frames(lines).groupBy("day", "uid").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("ts").alias("_first"), F.max("ts").alias("_last")
    )
    return per_user.groupBy("day").agg(
        F.sum("_lines").alias("lines"),
        F.count("uid").alias("users"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )


def archive_topic_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the topic export into a new folder and profile the files as written."""
    archive = work_path(spark, "topic-archive")
    archive_topic(topic_stream(spark, tables_dir), archive, AVAILABLE_NOW).awaitTermination()
    return archived_days(read_archive(spark, archive))
