"""Key/value message sources and sinks."""

from __future__ import annotations

import io

import pytest
from pyspark.sql import functions as F

from window_uniques.sources.messages import print_values, read_messages, write_console, write_messages

# Made-up messages, including awkward text.
ROWS = [(None, '{"uid":"a","ts":1}'), ("2", None), ("3", "gäst \r"), ("3", "gäst \r"), ("", "  ")]


def test_folder_round_trip_keeps_text_and_repeats(spark, scratch):
    df = spark.createDataFrame(ROWS, "key string, value string")
    write_messages(df, "parquet", f"{scratch}/topic", mode="errorifexists")
    back = read_messages(spark, "parquet", streaming=False, path=f"{scratch}/topic",
                         schema="key string, value string")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(Exception):
        write_messages(df, "parquet", f"{scratch}/topic", mode="errorifexists")


def test_console_prints_each_value_whole(spark):
    long_value = "x" * 5000
    df = spark.createDataFrame([("k", long_value), ("j", "short")], "key string, value string")
    out = io.StringIO()
    assert print_values(df, out) == 2
    assert sorted(out.getvalue().splitlines()) == sorted([long_value, "short"])


def test_console_returns_exactly_what_it_printed(spark):
    out = io.StringIO()
    drawn = write_console(spark.range(50).select(F.uuid().alias("value")), out)
    assert sorted(r.value for r in drawn.collect()) == sorted(out.getvalue().split())


def test_kafka_without_connector_explains_itself(spark):
    with pytest.raises(RuntimeError, match="spark-sql-kafka"):
        read_messages(spark, "kafka", streaming=False, subscribe="log-frames")
