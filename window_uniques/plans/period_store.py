"""Exact user counts per calendar period, kept in storage and brought up to date by arrivals.

Every user gets a number, and the users of a UTC day are the set bits of a bitmap.  Bitmaps
merge without loss, so weeks, months and years are answered from the days' bitmaps, and
no frame is read twice.  The store has two parts:

* ``<store>/users`` -- ``uid, number``;
* ``<store>/days/day=D`` -- ``arrived, bucket, users``: the users that day D gained with the
  arrivals of one date, in bitmaps of 32,768 numbers each.

Adding arrivals writes new files beside the old ones, and only for days that gained users; nothing
is rewritten or deleted.  Both parts are written in an order that lets a failed call be
repeated.  One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from window_uniques.functions import time as TM
from window_uniques.operators.sequence import running_offsets
from window_uniques.plans import topic
from window_uniques.session import reliable_checkpoint, work_path

_USERS = "uid STRING, number LONG"
_DAYS = "arrived DATE, bucket LONG, users BINARY, day DATE"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A part of the store, empty before the first write."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _numbered(users: DataFrame, store: str) -> DataFrame:
    """``uid`` and ``number`` of all ``users(uid)``; those that the store does not know are added to it."""
    path, spark = f"{store}/users", users.sparkSession
    new = users.join(_read(spark, path, _USERS), "uid", "left_anti").withColumn("one", F.lit(1))
    last = _read(spark, path, _USERS).agg(F.max("number")).first()[0] or 0
    numbers = running_offsets(new, "uid", "one", "before")
    numbers.select("uid", (F.col("before") + last + 1).alias("number")).write.mode("append").parquet(path)
    return users.join(_read(spark, path, _USERS), "uid")


def add_arrivals(frames: DataFrame, store: str) -> None:
    """Add valid ``frames(uid, ts, timestamp)`` to the store, whatever days they belong to.

    One call may bring the arrivals of several dates.  Frames that were added before change nothing.
    """
    spark, path = frames.sparkSession, f"{store}/days"
    arrived = TM.utc_date(F.unix_seconds("timestamp"))
    seen = frames.select("uid", TM.utc_date(F.col("ts")).alias("day"), arrived.alias("arrived"))
    seen = reliable_checkpoint(seen.groupBy("uid", "day").agg(F.min("arrived").alias("arrived")))
    placed = seen.join(_numbered(seen.select("uid").distinct(), store), "uid").select(
        "day", "arrived", F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number").alias("bit")
    )
    touched = F.broadcast(seen.select("day").distinct())  # calendar days
    stored = _read(spark, path, _DAYS).join(touched, "day", "left_semi").groupBy("day", "bucket").agg(F.bitmap_or_agg("users").alias("users"))
    known = F.expr("getbit(cast(conv(hex(substring(users, cast(bit DIV 8 AS INT) + 1, 1)), 16, 10) AS INT), cast(bit % 8 AS INT)) = 1")
    new = placed.join(stored, ["day", "bucket"], "left").where(~F.coalesce(known, F.lit(False)))
    gained = new.groupBy("day", "arrived", "bucket").agg(F.bitmap_construct_agg("bit").alias("users"))
    gained = reliable_checkpoint(gained)
    gained.repartition("day", F.floor(F.col("bucket") / 4096)).write.mode("append").partitionBy("day").parquet(path)


def period_counts(spark: SparkSession, store: str, periods=TM.PERIODS) -> DataFrame:
    """Distinct users of every period, and the arrival date that last raised their number.

    Returns ``period``, ``period_start``, ``users`` and ``last_changed``.  Reads bitmaps only.
    """
    start = lambda p: TM.timestamp_of_date(TM.period_start_date(F.col("day"), p)).alias("period_start")
    kinds = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), start(p)) for p in periods)))
    days = _read(spark, f"{store}/days", _DAYS).select("arrived", "bucket", "users", kinds.alias("p")).select("p.*", "arrived", "bucket", "users")
    group = ["period", "period_start"]
    merged = days.groupBy(*group, "bucket", "arrived").agg(F.bitmap_or_agg("users").alias("users"))
    so_far = Window.partitionBy(*group, "bucket").orderBy("arrived")
    grown = merged.select(*group, "bucket", "arrived", F.bitmap_count(F.bitmap_or_agg("users").over(so_far)).alias("users"))
    raised = F.col("users") > F.coalesce(F.lag("users").over(so_far), F.lit(0))
    buckets = grown.withColumn("raised", F.when(raised, F.col("arrived"))).groupBy(*group, "bucket").agg(
        F.max("users").alias("users"), F.max("raised").alias("last_changed")
    )
    return buckets.groupBy(*group).agg(F.sum("users").alias("users"), F.max("last_changed").alias("last_changed"))


def stored_period_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a new store up to date with the topic, one month of arrivals after the other, and answer from it."""
    store = work_path(spark, "period-store")
    frames = topic.arrived_frames(spark, tables_dir).withColumn("month", F.date_trunc("month", "timestamp"))
    frames = reliable_checkpoint(frames)
    for month in sorted(r[0] for r in frames.select("month").distinct().collect()):  # calendar months
        add_arrivals(frames.where(F.col("month") == F.lit(month)), store)
    return period_counts(spark, store)
