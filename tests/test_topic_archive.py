"""Archiving a topic by event day: lines land once, also when the job runs again."""

from __future__ import annotations

from window_uniques.sources.messages import read_messages
from window_uniques.streaming.topic_archive import archive_topic, archived_days, read_archive

SCHEMA = "key string, value string, topic string, partition int, offset long, timestamp timestamp, timestamp_type int"


def test_runs_add_only_new_messages(spark, scratch):
    import datetime as dt

    at = dt.datetime(2024, 10, 3)
    row = lambda offset, value: (None, value, "t", 0, offset, at, 1)
    first = [row(0, '{"uid":"a",\n"ts":86400}'), row(1, '{"uid":"a","ts":5}'), row(1, '{"uid":"a","ts":5}'), row(2, "{")]
    later = [row(1, '{"uid":"a","ts":5}'), row(3, '{"uid":1,"ts":6.5}')]

    def run():
        stream = read_messages(spark, "parquet", streaming=True, path=f"{scratch}/topic")
        archive_topic(stream, f"{scratch}/archive", {"availableNow": True}).awaitTermination()
        return sorted((str(r["day"]), r["value"]) for r in read_archive(spark, f"{scratch}/archive").collect())

    spark.createDataFrame(first, SCHEMA).write.mode("append").parquet(f"{scratch}/topic")
    lines = run()
    assert lines == [("1970-01-01", '{"uid":"a","ts":5}'), ("1970-01-02", '{"uid":"a", "ts":86400}')]
    assert run() == lines
    spark.createDataFrame(later, SCHEMA).write.mode("append").parquet(f"{scratch}/topic")
    assert run() == sorted([*lines, ("1970-01-01", '{"uid":1,"ts":6.5}')])
    days = archived_days(read_archive(spark, f"{scratch}/archive")).collect()
    assert sorted((r["lines"], r["users"], r["first_ts"], r["last_ts"]) for r in days) == [(1, 1, 86400, 86400), (2, 2, 5, 6)]
    rejected = spark.read.parquet(f"{scratch}/archive/rejected").collect()
    assert [(r["value"], r["reject_reason"]) for r in rejected] == [("{", "malformed")]


def test_a_topic_without_valid_messages(spark, scratch):
    for name, rows in {"none": [], "rejected": [(None, "{", "t", 0, 1, None, 1)]}.items():
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/{name}")
        stream = read_messages(spark, "parquet", streaming=True, path=f"{scratch}/{name}")
        archive_topic(stream, f"{scratch}/{name}-archive", {"availableNow": True}).awaitTermination()
        assert archived_days(read_archive(spark, f"{scratch}/{name}-archive")).collect() == []
