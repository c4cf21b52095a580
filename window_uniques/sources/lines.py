"""Archived log files as lines.

``read_lines`` scans UTF-8 text files, plain or gzip (by extension), one row
per line.  Lines are split on ``\\n`` only and a trailing ``\\r`` is dropped,
so Windows line ends disappear while a ``\\r`` inside a line is kept.  Blank
lines survive.  A missing path or an input without a single byte is an error
in batch mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def strip_line_end(value) -> Column:
    """The line without one trailing ``\\r`` (the rest of a CRLF line end)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(v, "\r\\z", "")


def _relative(uri: Column, root_path: str) -> Column:
    """The part of a file's URI after the root folder, or the name of a file that is the root."""
    root = root_path.rstrip("/")
    encoded = F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    inside = F.substr(path, F.lit(len(root) + 2))
    return F.when(path.startswith(root + "/"), inside).when(path == root, F.substring_index(path, "/", -1)).otherwise(path)


def read_lines(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """Lines of every file under ``path``: ``file_path`` (relative to ``path``) and ``value``.

    Also carries ``_block_start``, the byte offset of the file split the line
    was read from, which ``with_line_numbers`` uses to number lines without
    moving a file into one task.
    """
    if not streaming:
        _require_input(spark, path)
    reader = (spark.readStream if streaming else spark.read).schema(LINE_SCHEMA)
    reader = reader.option("lineSep", "\n").option("recursiveFileLookup", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.text(path)
    return raw.select(
        _relative(F.col("_metadata.file_path"), _root_path(spark, path)).alias("file_path"),
        strip_line_end("value").alias("value"),
        F.col("_metadata.file_block_start").alias("_block_start"),
    )


def _root_path(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getPath()


def _require_input(spark: SparkSession, path: str) -> None:
    """Fail on a missing path or an input of zero bytes."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(f"input path does not exist: {path}")
    if fs.getContentSummary(hpath).getLength() == 0:
        raise ValueError(f"input has no data: {path}")


def lines_from_table(log_lines: DataFrame) -> DataFrame:
    """Archived lines stored as a table (file_path, line_no, value), line ends removed."""
    return log_lines.select("file_path", "line_no", strip_line_end("value").alias("value"))
