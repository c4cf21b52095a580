"""Distinct users over a trailing span, at every step of time.

``distinct_users_trailing`` answers "how many users were active in the last 24
hours?" for every minute.  No frame is copied for each of the 1,440 minutes that it
counts in: a user's activity adds one to the count when it begins to matter and
takes one off when it no longer does, unless the user came back before.  The changes
are summed for each minute, and a running total gives the counts.

A user has at most one row for each step of the calendar, however many frames they
send, and the running total works on one row for each step, in blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from window_uniques.functions import time as TM


def distinct_users_trailing(frames: DataFrame, span="24 hours", step="1 minute") -> DataFrame:
    """Users with a frame in ``[as_of - span, as_of)``, for every ``as_of`` that has any.

    ``frames`` holds ``uid`` and ``ts``; ``as_of`` runs over all multiples of ``step``,
    also those at which nothing happens.  ``span`` must be a multiple of ``step``.
    Repeated frames and their order change nothing; without frames there are no rows.
    """
    size = TM.seconds_of(step)
    if TM.seconds_of(span) % size:
        raise ValueError(f"span {span!r} is not a multiple of step {step!r}")
    steps = TM.seconds_of(span) // size
    seen = frames.select("uid", F.floor(F.col("ts") / size).cast("long").alias("slot")).dropDuplicates()
    back = F.lead("slot").over(Window.partitionBy("uid").orderBy("slot"))
    seen = seen.withColumn("last", F.least(F.col("slot") + steps, F.coalesce(back, F.col("slot") + steps)))
    changes = seen.select(
        F.explode(F.array(
            F.struct((F.col("slot") + 1).alias("at"), F.lit(1).alias("change")),
            F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("change")),
        )).alias("c")
    ).groupBy("c.at").agg(F.sum("c.change").alias("change"))
    return _running_counts(changes, steps).select(F.timestamp_seconds(F.col("at") * size).alias("as_of"), "users")


def _running_counts(changes: DataFrame, steps: int) -> DataFrame:
    """``users`` at every slot ``at`` with any, from ``changes(at, change)``.

    Slots are cut into blocks of ``steps``.  As no activity counts for longer than that,
    every block with users holds a change, so only such blocks are filled in.
    """
    block = F.floor(F.col("at") / steps)
    changes = changes.withColumn("block", block)
    ahead = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each block of the calendar
    blocks = changes.groupBy("block").agg(F.sum("change").alias("_sum"))
    blocks = blocks.select("block", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("change"), (F.col("block") * steps).alias("at"))
    inside = Window.partitionBy("block").orderBy("at")
    filled = changes.unionByName(blocks).groupBy("block", "at").agg(F.sum("change").alias("change")).select(
        "at",
        F.sum("change").over(inside).alias("users"),
        F.coalesce(F.lead("at").over(inside), (F.col("block") + 1) * steps).alias("next"),
    )
    return filled.where("users > 0").select(F.explode(F.sequence("at", F.col("next") - 1)).alias("at"), "users")
