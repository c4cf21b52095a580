"""How late frames arrive, and which lateness bound keeps a wanted share of them.

A stream with a lateness bound drops frames that lie further behind the newest event
time seen than the bound.  ``behind_newest`` tells for every frame how far behind it
was on arrival; ``lateness_needed`` finds the smallest bound for each wanted share.

The newest event time is a running maximum over the whole topic in order of arrival.
It is taken in three steps -- days, seconds of a day, messages of a second -- so no task
sees more than a day's seconds or a second's messages.  Each step reads the frames, so
they are decoded once and kept in the checkpoint folder.  The shares come from an exact
histogram of the delays, which is summed by hours first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from window_uniques.session import reliable_checkpoint

PERMILLES = (900, 990, 999, 1000)


def behind_newest(frames: DataFrame) -> DataFrame:
    """Add ``behind``: seconds from each frame's ``ts`` to the newest one that had arrived.

    Frames that arrive at the same ``timestamp`` see each other.
    """
    second = F.unix_seconds("timestamp")
    frames = reliable_checkpoint(frames).withColumn("_second", second)
    tops = frames.groupBy("_second").agg(F.max("ts").alias("_top")).withColumn("_day", F.floor(F.col("_second") / 86400))
    ahead = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    days = tops.groupBy("_day").agg(F.max("_top").alias("_top"))  # one row for each day of arrivals
    days = days.select("_day", F.max("_top").over(ahead("_day")).alias("_earlier"))
    before = tops.join(days, "_day").select("_second", F.greatest("_earlier", F.max("_top").over(ahead("_day", "_second"))).alias("_before"))
    so_far = Window.partitionBy("_second").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.greatest("_before", F.max("ts").over(so_far))
    return frames.join(before, "_second").withColumn("behind", newest - F.col("ts")).drop("_second", "_before")


def lateness_needed(frames: DataFrame, by: str, permilles=PERMILLES) -> DataFrame:
    """The smallest bound that keeps each share of the frames, for each value of column ``by``.

    ``frames`` holds one row a message with ``ts``, ``timestamp`` and ``by``.  Returns ``by``,
    ``permille``, ``lateness_seconds`` and ``kept``, the frames that lie no further behind.
    """
    delays = reliable_checkpoint(behind_newest(frames).groupBy(by, "behind").agg(F.count("*").alias("n")))
    delays = delays.withColumn("hour", F.floor(F.col("behind") / 3600))
    all_rows = Window.partitionBy(by)
    hours = delays.groupBy(by, "hour").agg(F.sum("n").alias("n")).select(
        by, "hour", F.sum("n").over(all_rows).alias("total"), (F.sum("n").over(all_rows.orderBy("hour")) - F.col("n")).alias("before")
    )
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(by, "hour").orderBy("behind"))
    counted = delays.join(hours, [by, "hour"]).select(by, "behind", "total", upto.alias("upto"))
    wanted = counted.withColumn("permille", F.explode(F.array(*(F.lit(p) for p in permilles))))
    enough = wanted.where(F.col("upto") * 1000 >= F.col("permille") * F.col("total"))
    return enough.groupBy(by, "permille").agg(F.min("behind").alias("lateness_seconds"), F.min("upto").alias("kept"))
