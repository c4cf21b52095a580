"""Work folders come from spark.checkpoint.dir."""

from __future__ import annotations

from window_uniques.session import checkpoint_root, reliable_checkpoint, work_path


def test_work_paths_live_under_the_checkpoint_dir_and_are_unique(spark):
    root = checkpoint_root(spark)
    assert root == checkpoint_root(spark)
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_reliable_checkpoint_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    frozen = reliable_checkpoint(df)
    plan = frozen._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan
    assert sorted(r["count"] for r in frozen.collect()) == sorted(r["count"] for r in df.collect())


def test_spread_only_helps_scans_with_few_partitions(spark):
    from window_uniques.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(1000).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == min(cores, 512)
    wide = spark.range(1000).repartition(cores)
    assert spread(wide) is wide
