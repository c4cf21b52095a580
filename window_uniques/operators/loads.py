"""Reconciling loader runs with what landed in the topic.

A loader run sends every line of one file, keyed by line number, to a
topic.  Spark's sinks have no per-message callback, so delivery is checked
afterwards: the messages of a run are the keyed messages of its topic whose
arrival time lies within the run's [started_at, finished_at]; runs of one
topic never overlap in time.

Matching messages to runs is a range join.  It is done as an equi-join on
(topic, time bucket) -- each run is listed under every bucket its interval
touches -- followed by the exact interval test, so no message is compared
with runs outside its own bucket.  The run table is broadcast when its size
is checked to be small: a large load puts most of its messages in a few
buckets, which a shuffle join would send to a few tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from window_uniques.functions import time as TM
from window_uniques.session import reliable_checkpoint

BUCKET_SECONDS = 3600


def _bucket(ts_col) -> F.Column:
    return F.floor(F.unix_seconds(ts_col) / F.lit(BUCKET_SECONDS)).cast("long")


def landed_messages(loads: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct keyed messages assigned to the run whose interval holds their arrival.

    Messages are matched to runs first and deduplicated on their id after,
    so only landed messages are shuffled.
    """
    keyed = messages.filter(F.col("key").isNotNull())
    runs = loads.select(
        "load_id",
        "topic",
        "started_at",
        "finished_at",
        F.explode(F.sequence(_bucket("started_at"), _bucket("finished_at"))).alias("_bucket"),
    )
    matched = (
        keyed.withColumn("_bucket", _bucket("timestamp"))
        .join(runs, ["topic", "_bucket"])
        .filter(F.col("timestamp").between(F.col("started_at"), F.col("finished_at")))
        .select("load_id", "topic", "key", "value", "partition", "offset", "timestamp")
    )
    return matched.dropDuplicates(["topic", "partition", "offset"])


def sent_lines(loads: DataFrame, lines: DataFrame) -> DataFrame:
    """What each run sent: every line of its file, key = line number as text."""
    runs = loads.select("load_id", "file_path", "topic")
    return lines.join(runs, "file_path").select(
        "load_id", "topic", F.col("line_no").cast("string").alias("key"), "value"
    )


def receipts(sent: DataFrame, landed: DataFrame, by=("load_id",)) -> DataFrame:
    """Per sent message: copies landed with the same key and value, status, first position.

    ``status`` is 'missing' (0 copies), 'delivered' (1) or 'duplicated' (more);
    ``partition`` and ``offset`` are those of the earliest copy (by arrival,
    then partition, then offset), null when missing.  ``by`` scopes matching,
    e.g. to one loader run, since keys restart at 1 on every load.
    """
    keys = [*by, "key", "value"]
    copies = landed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
    )
    joined = sent.join(copies, keys, "left")
    n = F.coalesce(F.col("copies"), F.lit(0)).cast("long")
    return joined.select(
        *[c for c in sent.columns],
        F.when(n == 0, "missing").when(n == 1, "delivered").otherwise("duplicated").alias("status"),
        n.alias("copies"),
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
    )


def delivery_report(loads: DataFrame, lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Per run and sent line: copies landed, status and the first copy's position."""
    sent = sent_lines(loads, lines).select("load_id", "key", "value")
    return receipts(sent, landed_messages(loads, messages))


def load_summary(loads: DataFrame, lines: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per run: file lines, delivered, duplicated, missing and landed messages.

    One pass: sent lines and landed copies meet in a full outer join, so
    landed messages that match no line still count towards ``landed``.
    """
    sent = sent_lines(loads, lines).select("load_id", "key", "value", F.lit(True).alias("_sent"))
    copies = landed_messages(loads, messages).groupBy("load_id", "key", "value").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    both = sent.join(copies, ["load_id", "key", "value"], "full")
    n = F.coalesce(F.col("_copies"), F.lit(0))
    is_sent = F.coalesce(F.col("_sent"), F.lit(False))
    per_run = both.groupBy("load_id").agg(
        F.count(F.when(is_sent, True)).alias("lines"),
        F.count(F.when(is_sent & (n == 1), True)).alias("delivered"),
        F.count(F.when(is_sent & (n > 1), True)).alias("duplicated"),
        F.count(F.when(is_sent & (n == 0), True)).alias("missing"),
        F.sum(n).cast("long").alias("landed"),
    )
    return (
        loads.select("load_id", "file_path")
        .join(per_run, "load_id", "left")
        .fillna(0, ["lines", "delivered", "duplicated", "missing", "landed"])
        .select("load_id", "file_path", "lines", "delivered", "duplicated", "missing", "landed")
    )


def resend_missing_lines(loads: DataFrame, lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages to send again so that every line of every run lands at least once."""
    report = delivery_report(loads, lines, messages).filter(F.col("status") == "missing")
    return report.join(loads.select("load_id", "topic"), "load_id").select(
        "load_id", "topic", "key", "value"
    )


def load_impact_per_day(loads: DataFrame, frames: DataFrame) -> DataFrame:
    """Distinct users per run and event day before the run and with its frames, where it added any.

    ``frames(topic, key, timestamp, uid, ts)`` are valid frames; those with a key came
    from the loader.  Each (topic, day, user) is reduced to the first arrival of any
    frame and of a loaded one.  A run added a user to a day exactly if the first arrival
    lies within the run and a loaded one came before the run ended.

    The users before a run are a running total over hours of arrival, plus those that
    arrived earlier in the hour in which the run started.
    """
    loaded = F.when(F.col("key").isNotNull(), F.col("timestamp"))
    arrivals = reliable_checkpoint(
        frames.select("topic", "uid", "timestamp", loaded.alias("_loaded"), TM.utc_date(F.col("ts")).alias("day"))
        .groupBy("topic", "day", "uid")
        .agg(F.min("timestamp").alias("first_at"), F.min("_loaded").alias("loaded_at"))
        .select("topic", "day", "first_at", "loaded_at", _bucket("first_at").alias("_bucket"))
    )
    runs = loads.select("load_id", "topic", "started_at", "finished_at").distinct()
    hours = F.explode(F.sequence(_bucket("started_at"), _bucket("finished_at")))
    added = (
        arrivals.filter(F.col("loaded_at").isNotNull())
        .join(runs.withColumn("_bucket", hours), ["topic", "_bucket"])
        .filter(F.col("first_at").between(F.col("started_at"), F.col("finished_at")))
        .filter(F.col("loaded_at") <= F.col("finished_at"))
        .groupBy("load_id", "topic", "day", "started_at")
        .agg(F.count(F.lit(1)).alias("_added"))
        .withColumn("_bucket", _bucket("started_at"))
    )
    added = reliable_checkpoint(added)
    per_hour = arrivals.groupBy("topic", "day", "_bucket").agg(F.count(F.lit(1)).alias("_users"))
    earlier = Window.partitionBy("topic", "day").orderBy("_bucket").rangeBetween(Window.unboundedPreceding, -1)
    totals = (
        added.unionByName(per_hour, allowMissingColumns=True)
        .withColumn("_before", F.coalesce(F.sum("_users").over(earlier), F.lit(0)))
        .filter(F.col("load_id").isNotNull())
    )
    same_hour = (
        arrivals.join(added.select("load_id", "topic", "day", "started_at", "_bucket"), ["topic", "day", "_bucket"])
        .filter(F.col("first_at") < F.col("started_at"))
        .groupBy("load_id", "day")
        .agg(F.count(F.lit(1)).alias("_same_hour"))
    )
    before = F.col("_before") + F.coalesce(F.col("_same_hour"), F.lit(0))
    return totals.join(same_hour, ["load_id", "day"], "left").select(
        "load_id", "day", before.alias("users_before"), (before + F.col("_added")).alias("users_after")
    )
