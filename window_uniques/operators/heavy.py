"""The heaviest senders of each day, in memory that does not grow with the users.

A day's summary is a frequent-items sketch: it tracks at most ``TRACKED`` senders, and its
counts are off by less than 0.03 % of the day's frames.  Summaries of separate portions
-- partitions of a topic, arrivals of different days -- merge into one of the same size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_uniques.functions import time as TM

TRACKED = 10_000


def summarise_senders(frames: DataFrame, portion: str) -> DataFrame:
    """One summary for each UTC day and value of ``portion``; one row of ``frames`` is one frame."""
    return frames.groupBy(TM.utc_date(F.col("ts")).alias("day"), portion).agg(
        F.count("*").alias("frames"), F.expr(f"approx_top_k_accumulate(uid, {TRACKED})").alias("senders")
    )


def merge_senders(summaries: DataFrame) -> DataFrame:
    """One summary a day from those of its portions."""
    return summaries.groupBy("day").agg(
        F.sum("frames").alias("frames"), F.expr(f"approx_top_k_combine(senders, {TRACKED})").alias("senders")
    )


def heavy_senders(summaries: DataFrame, percent: float = 1.0) -> DataFrame:
    """Senders with more than ``percent`` of a day's frames: ``day``, ``uid`` and estimated ``frames``.

    Those with less than nine tenths of it are never reported; between the two, the estimate decides.
    ``percent`` must be at least 1, or the summaries' error would matter.
    """
    if percent < 1:
        raise ValueError("summaries are too coarse for shares below 1 percent")
    most = int(200 / percent)
    top = F.expr(f"approx_top_k_estimate(senders, {most})")
    rows = summaries.select("day", F.col("frames").alias("total"), F.explode(top).alias("t"))
    return rows.where(F.col("t.count") * 10_000 > 95 * percent * F.col("total")).select("day", F.col("t.item").alias("uid"), F.col("t.count").alias("frames"))
