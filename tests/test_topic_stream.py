"""The topic export as a stream: one file, or a folder of files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from window_uniques.streaming.queries import stream_users_per_day, topic_stream


def _export(spark, folder: str, files: int) -> None:
    """Made-up frames of ten users on one day each."""
    frames = spark.range(10).select(
        F.lit(None).cast("string").alias("key"),
        F.format_string('{"uid":"u%d","ts":%d}', "id", F.col("id") % 2 * 86400).alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds("id").alias("timestamp"), F.lit(1).alias("timestamp_type"),
    )
    frames.repartition(files).write.parquet(folder)


def test_a_folder_of_files_is_read_whole(spark, scratch):
    _export(spark, f"{scratch}/frame_messages.parquet", 3)
    _export(spark, f"{scratch}/old_frame_messages.parquet", 1)
    days = stream_users_per_day(spark, scratch).collect()
    assert sorted((str(r.period_start), r.users) for r in days) == [("1970-01-01", 5), ("1970-01-02", 5)]


def test_a_single_file_is_read(spark, scratch):
    _export(spark, f"{scratch}/written", 1)
    os.mkdir(f"{scratch}/tables")
    part = next(f for f in os.listdir(f"{scratch}/written") if f.endswith(".parquet"))
    os.link(f"{scratch}/written/{part}", f"{scratch}/tables/frame_messages.parquet")
    seen = []
    query = topic_stream(spark, f"{scratch}/tables").writeStream.foreachBatch(lambda batch, _: seen.append(batch.count()))
    query.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert seen == [10]
