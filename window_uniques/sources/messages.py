"""Keyed string messages: topics (Kafka) and folders of key/value files.

A message has ``key`` and ``value`` text (either may be null) and, when read
from a topic, its ``topic``, ``partition``, ``offset`` and arrival
``timestamp``.  The same functions read a Kafka topic (with the
``spark-sql-kafka-0-10`` package on the classpath) or a folder of Parquet /
JSON files holding those columns, as a batch or as a stream.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from window_uniques.session import reliable_checkpoint
from window_uniques.sources.tables import FRAME_MESSAGES

KEY_VALUE = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


def read_messages(
    spark: SparkSession,
    format: str = "kafka",
    streaming: bool = True,
    path: str | None = None,
    schema: T.StructType = FRAME_MESSAGES,
    **options,
) -> DataFrame:
    """Read messages from the earliest offset (Kafka) or from a folder of files.

    For Kafka pass ``subscribe`` and ``kafka.bootstrap.servers`` (default
    ``localhost:9092``); ``startingOffsets`` defaults to ``earliest``.  For
    files pass ``path``; the declared ``schema`` is used and nothing is
    inferred.
    """
    reader = spark.readStream if streaming else spark.read
    if format == "kafka":
        opts = {"kafka.bootstrap.servers": "localhost:9092", "startingOffsets": "earliest"}
        opts.update(options)
        raw = _with_connector_hint(lambda: reader.format("kafka").options(**opts).load())
        return raw.select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "topic",
            "partition",
            "offset",
            "timestamp",
        )
    if path is None:
        raise ValueError("a file-based message source needs a path")
    df = reader.schema(schema).format(format).options(**options).load(path)
    return df.select(*[c for c in MESSAGE_COLUMNS if c in df.columns])


def _with_connector_hint(action):
    try:
        return action()
    except Exception as exc:
        if "kafka" in str(exc).lower() and "data source" in str(exc).lower():
            raise RuntimeError(
                "the Kafka source/sink needs the spark-sql-kafka-0-10 package on the classpath "
                "(for example --packages org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>)"
            ) from exc
        raise


def write_messages(messages: DataFrame, format: str = "kafka", path: str | None = None, mode: str = "append", **options) -> None:
    """Write ``key``/``value`` messages to a Kafka topic or to a folder (batch).

    Folder writes go through Spark's commit protocol, so a retried task
    leaves no extra copies; write each load to a new folder.  The Kafka sink
    is at-least-once.
    """
    kv = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if format == "kafka":
        opts = {"kafka.bootstrap.servers": "localhost:9092"}
        opts.update(options)
        _with_connector_hint(lambda: kv.write.format("kafka").options(**opts).save())
        return
    if path is None:
        raise ValueError("a file-based message sink needs a path")
    kv.write.mode(mode).format(format).options(**options).save(path)


def print_values(messages: DataFrame, out=None) -> int:
    """Print every ``value`` in full on its own line; returns the number printed.

    Rows are streamed to the driver one partition at a time, so the
    printout never holds the whole table in memory.
    """
    out = out or sys.stdout
    n = 0
    for row in messages.select("value").toLocalIterator():
        out.write(f"{row.value}\n")
        n += 1
    out.flush()
    return n


def write_console(messages: DataFrame, out=None) -> DataFrame:
    """Print each message value to standard output and return the values printed.

    The values are computed once and kept in the checkpoint folder.
    """
    values = reliable_checkpoint(messages.select("value"))
    print_values(values, out)
    return values
