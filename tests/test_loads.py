"""Delivery reconciliation of loader runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from window_uniques.operators import loads as LD


def _inputs(spark):
    loads = spark.createDataFrame(
        [(1, "f", "t", "sync", "2025-01-01 00:00:00", "2025-01-01 00:10:00"),
         (2, "f", "t", "sync", "2025-01-01 01:59:00", "2025-01-01 02:01:00"),
         (3, "g", "t", "async", "2025-01-02 00:00:00", "2025-01-02 00:00:10")],
        "load_id long, file_path string, topic string, mode string, s string, e string",
    ).select("load_id", "file_path", "topic", "mode", F.to_timestamp("s").alias("started_at"),
             F.to_timestamp("e").alias("finished_at"))
    lines = spark.createDataFrame(
        [("f", 1, "a"), ("f", 2, "b"), ("f", 3, "c"), ("g", 1, "x")], "file_path string, line_no long, value string"
    )
    msgs = spark.createDataFrame(
        [
            ("1", "a", "t", 0, 0, "2025-01-01 00:00:01"),
            ("3", "c", "t", 0, 1, "2025-01-01 00:00:02"),
            ("3", "c", "t", 1, 0, "2025-01-01 00:10:00"),
            ("3", "c", "t", 1, 0, "2025-01-01 00:10:00"),  # the export delivered this row twice
            ("3", "c", "t", 0, 2, "2025-01-01 00:00:02"),
            ("9", "zz", "t", 0, 3, "2025-01-01 00:05:00"),
            (None, "a", "t", 0, 4, "2025-01-01 00:05:00"),
            ("1", "a", "t", 0, 5, "2025-01-01 02:00:30"),
            ("1", "a", "t", 0, 6, "2025-01-01 03:00:00"),
        ],
        "key string, value string, topic string, partition int, offset long, ts string",
    ).select("key", "value", "topic", "partition", "offset", F.to_timestamp("ts").alias("timestamp"))
    return loads, lines, msgs


def test_delivery_report(spark):
    got = sorted(tuple(r) for r in LD.delivery_report(*_inputs(spark)).collect())
    assert got == [
        (1, "1", "a", "delivered", 1, 0, 0),
        (1, "2", "b", "missing", 0, None, None),
        (1, "3", "c", "duplicated", 3, 0, 1),
        (2, "1", "a", "delivered", 1, 0, 5),
        (2, "2", "b", "missing", 0, None, None),
        (2, "3", "c", "missing", 0, None, None),
        (3, "1", "x", "missing", 0, None, None),
    ]


def test_summary_and_resend(spark):
    summary = sorted(tuple(r) for r in LD.load_summary(*_inputs(spark)).collect())
    assert summary == [(1, "f", 3, 1, 1, 1, 5), (2, "f", 3, 1, 0, 2, 1), (3, "g", 1, 0, 0, 1, 0)]
    resend = sorted(tuple(r) for r in LD.resend_missing_lines(*_inputs(spark)).collect())
    assert resend == [(1, "t", "2", "b"), (2, "t", "2", "b"), (2, "t", "3", "c"), (3, "t", "1", "x")]


def test_receipts_for_one_load(spark):
    sent = spark.createDataFrame([(1, "1", "a"), (1, "2", "b"), (1, "3", "c")], "load_id long, key string, value string")
    landed = spark.createDataFrame(
        [(1, "1", "a", 0, 0, "2025-01-01 00:00:00"), (1, "3", "c", 0, 1, "2025-01-01 00:00:01"),
         (1, "3", "c", 0, 2, "2025-01-01 00:00:02")],
        "load_id long, key string, value string, partition int, offset long, t string",
    ).withColumn("timestamp", F.to_timestamp("t"))
    got = sorted((r.key, r.status, r.copies) for r in LD.receipts(sent, landed).collect())
    assert got == [("1", "delivered", 1), ("2", "missing", 0), ("3", "duplicated", 2)]
