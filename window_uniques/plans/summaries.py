"""One small summary of users per day, from which any calendar period is answered.

A day's summary is a Theta sketch of its users.  Its size is bounded whatever the
number of users, it does not change when messages are repeated, and sketches merge,
so a user active on several days of a month counts once.  The store is a folder of
table versions: adding frames writes a new version beside the old ones, and readers
take the latest complete one.  Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_uniques.functions import time as TM
from window_uniques.operators.counts import sketch_users
from window_uniques.plans.topic import topic_frames
from window_uniques.session import work_path

#: A summary keeps at most 2**14 user hashes: exact up to there, within about 1% beyond.
LG_ENTRIES = 14
SCHEMA = "day DATE, users BINARY"


def summarise_days(frames: DataFrame) -> DataFrame:
    """One summary of users per UTC day of valid ``frames(uid, ts)``."""
    return frames.groupBy(TM.utc_date(F.col("ts")).alias("day")).agg(sketch_users(LG_ENTRIES).alias("users"))


def _versions(spark: SparkSession, store: str) -> dict[int, bool]:
    """Version numbers in the store, each with whether it was written completely."""
    of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = of(store)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    folders = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("version=")]
    return {int(p.getName().split("=")[1]): fs.exists(of(p, "_SUCCESS")) for p in folders}


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The store's current summaries, one row per UTC day; none if nothing was added yet."""
    complete = [n for n, done in _versions(spark, store).items() if done]
    if not complete:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(f"{store}/version={max(complete)}")


def add_frames(frames: DataFrame, store: str) -> DataFrame:
    """Merge new and late frames into the stored summaries; returns them as stored.

    Frames that were added before change nothing.  One writer at a time.
    """
    spark = frames.sparkSession
    both = read_summaries(spark, store).unionByName(summarise_days(frames))
    merged = both.groupBy("day").agg(F.theta_union_agg("users", LG_ENTRIES).alias("users"))
    merged.write.parquet(f"{store}/version={max(_versions(spark, store), default=0) + 1}")
    return read_summaries(spark, store)


def users_per_period(summaries: DataFrame, periods=TM.PERIODS) -> DataFrame:
    """Estimated distinct users per calendar period, from daily summaries alone."""
    kinds = [
        F.struct(
            F.lit(p).alias("period"),
            TM.timestamp_of_date(TM.period_start_date(F.col("day"), p)).alias("period_start"),
        )
        for p in periods
    ]
    tagged = summaries.select("users", F.explode(F.array(*kinds)).alias("_p")).select("_p.*", "users")
    merged = tagged.groupBy("period", "period_start").agg(F.theta_union_agg("users", LG_ENTRIES).alias("_all"))
    return merged.select("period", "period_start", F.theta_sketch_estimate("_all").cast("double").alias("users"))


def period_users_from_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the topic by day into a new store and answer day, week, month and year from it."""
    return users_per_period(add_frames(topic_frames(spark, tables_dir), work_path(spark, "day-summaries")))
