"""Heavy senders from summaries of bounded size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from window_uniques.operators.heavy import heavy_senders, merge_senders, summarise_senders


def test_far_more_users_than_a_summary_tracks(spark):
    light = spark.range(300_000).select(F.concat(F.lit("u"), "id").alias("uid"), (F.col("id") % 4).alias("partition"))
    heavy = {"crawler": 90_000, "just above": 4_300, "well below": 3_000}
    frames = light
    for i, (uid, n) in enumerate(heavy.items()):
        frames = frames.unionByName(spark.range(n).select(F.lit(uid).alias("uid"), F.lit(i).cast("long").alias("partition")))
    frames = frames.withColumn("ts", F.lit(1_730_000_000)).repartition(16)
    total = 300_000 + sum(heavy.values())
    summaries = summarise_senders(frames, "partition")
    got = {r.uid: r.frames for r in heavy_senders(merge_senders(summaries)).collect()}
    assert set(got) == {"crawler", "just above"}
    assert all(abs(n - heavy[uid]) <= total / 1000 for uid, n in got.items())
    assert merge_senders(summaries).agg(F.max(F.length("senders.sketch"))).first()[0] < 1 << 19
    assert heavy_senders(merge_senders(summaries.limit(0))).isEmpty()
    with pytest.raises(ValueError):
        heavy_senders(summaries, 0.1)
