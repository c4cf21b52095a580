"""Numbering rows in a global order without moving all rows into one task.

``running_offsets`` is a distributed prefix sum: rows are range-partitioned
by the ordering column, the partitioning is frozen with a reliable
checkpoint (so a retried task cannot see different range bounds), per
partition totals -- one row per partition -- are summed in order and
broadcast, and each partition adds its own running sum.

``positions_within`` numbers rows inside large groups (for example the lines
of one file) in bounded chunks: a group that holds a third of all rows is
still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from window_uniques.session import reliable_checkpoint


def running_offsets(sizes: DataFrame, order_col: str, size_col: str, out: str = "offset") -> DataFrame:
    """Add ``out`` = sum of ``size_col`` over all rows ordered before this one."""
    ranged = reliable_checkpoint(
        sizes.repartitionByRange(order_col).withColumn("_part", F.spark_partition_id())
    )
    totals = ranged.groupBy("_part").agg(F.sum(size_col).alias("_total"))
    # One row per partition: the bound is the partition count, not the data.
    bases = totals.select(
        "_part",
        (F.sum("_total").over(Window.orderBy("_part")) - F.col("_total")).alias("_base"),
    )
    earlier = Window.partitionBy("_part").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = ranged.withColumn("_within", F.coalesce(F.sum(size_col).over(earlier), F.lit(0)))
    return (
        within.join(F.broadcast(bases), "_part")
        .withColumn(out, (F.col("_base") + F.col("_within")).cast("long"))
        .drop("_part", "_base", "_within")
    )


def positions_within(
    rows: DataFrame,
    group_col: str,
    order_col: str,
    keep,
    out: str = "position",
    chunk: int = 100_000,
) -> DataFrame:
    """Number the rows flagged by boolean column ``keep`` 1, 2, ... within each group.

    ``order_col`` must be a positive integer position (such as a line number).
    Positions are computed per chunk of ``chunk`` consecutive order values:
    kept rows in earlier chunks are counted per chunk and summed over the
    (few) chunks of a group; inside a chunk a window of at most ``chunk``
    rows does the rest.  Rows not kept get a null position.
    """
    chunked = rows.withColumn("_chunk", F.floor((F.col(order_col) - 1) / F.lit(chunk)).cast("long"))
    per_chunk = chunked.groupBy(group_col, "_chunk").agg(
        F.count(F.when(F.col(keep), True)).alias("_kept")
    )
    before = per_chunk.select(
        group_col,
        "_chunk",
        F.coalesce(
            F.sum("_kept").over(
                Window.partitionBy(group_col).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    inside = Window.partitionBy(group_col, "_chunk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = chunked.withColumn("_in", F.sum(F.when(F.col(keep), 1).otherwise(0)).over(inside))
    return (
        counted.join(before, [group_col, "_chunk"])
        .withColumn(out, F.when(F.col(keep), (F.col("_before") + F.col("_in")).cast("long")))
        .drop("_chunk", "_before", "_in")
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Line numbers (from 1) for lines read by ``read_lines``, from split positions.

    The row id taken right after the scan rises by one from line to line of a
    file split, so a line's place is its id less the split's first one, plus the
    lines of the file's earlier splits.  Those come from a table with one row for
    each split, which every task gets whole; the lines themselves are never
    shuffled.  Call directly on the output of ``read_lines``.

    The files are scanned twice.  Should the second scan cut them into other splits (Spark
    may do so when executors join in between), the job fails; run it again then.
    """
    ordered = lines.withColumn("_rid", F.monotonically_increasing_id())
    return placed_in_splits(ordered, split_bases(ordered))


def split_bases(ordered: DataFrame) -> DataFrame:
    """One row for each file split of ``ordered``: its lines, its first row id and the lines before it."""
    splits = ordered.groupBy("file_path", "_block_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("_block_start").rowsBetween(Window.unboundedPreceding, -1)
    return splits.withColumn("_ahead", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))


def placed_in_splits(ordered: DataFrame, bases: DataFrame) -> DataFrame:
    """Number the lines of ``ordered`` by their splits' ``bases``; fail on a line that does not fit in."""
    inside = F.col("_rid") - F.col("_first")
    fits = F.coalesce((inside >= 0) & (inside < F.col("_n")), F.lit(False))
    changed = F.raise_error(F.lit("the files were cut into other splits while their lines were numbered; run the job again"))
    return (
        ordered.join(F.broadcast(bases), ["file_path", "_block_start"], "left")
        .withColumn("line_no", F.when(fits, F.col("_ahead") + inside + 1).otherwise(changed.cast("long")))
        .drop("_rid", "_n", "_first", "_ahead", "_block_start")
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Key every line with its position over all files in path order, from 1.

    ``lines`` holds ``file_path``, ``line_no`` (position in the file, from 1)
    and ``value``.  A file's first key is the number of lines in the files
    before it (byte order of the path) plus one.
    """
    sizes = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("_lines"))
    offsets = running_offsets(sizes, "file_path", "_lines", "_offset").drop("_lines")
    return lines.join(offsets, "file_path").select(
        (F.col("_offset") + F.col("line_no")).cast("string").alias("key"), "value"
    )
