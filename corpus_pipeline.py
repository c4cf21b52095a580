"""From raw documents to packed training windows, in five stages.

1. *quality rules* drop short, repetitive and outlying documents;
2. *similarity join* keeps one document of each group of near copies;
3. *secrets* are masked in the texts;
4. *mixing* samples documents towards flatter shares of source, language and topic;
5. *packing* cuts the tokens of what is left into windows of 4,096.

Every stage reads what the one before kept, as a Parquet table in the shared work
folder.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from window_uniques.llm.jaccard_join import similar_groups
from window_uniques.llm.mixing import layout_topic, mix_texts
from window_uniques.llm.packing import TOKENIZER_FILE, pack_texts
from window_uniques.llm.quality_rules import judge_texts
from window_uniques.llm.secrets import find_secrets
from window_uniques.session import reliable_checkpoint, work_path

MASK = "[secret]"
#: Row keys (8 bytes each) that may be sent to all executors; more are joined by a shuffle.
MOST_SENT_KEYS = 1_000_000


def _row_key() -> Column:
    """Names a row by its content, so that null or repeated ids cannot mix rows up."""
    return F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("doc_id", "text", "lang", "source")))


def _keys(rows: DataFrame) -> DataFrame:
    """Materialised keys, to be sent whole to every task only while they are few."""
    rows = reliable_checkpoint(rows.distinct())
    return F.broadcast(rows) if rows.count() <= MOST_SENT_KEYS else rows


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    keyed = docs.withColumn("_row", _row_key())
    judged = judge_texts(keyed.select(F.col("_row").alias("doc_id"), "text", "lang", "source"))
    rejected = _keys(judged.where("not kept").select(F.col("doc_id").alias("_row")))
    return keyed.join(rejected, "_row", "left_anti").drop("_row")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; those without an id come last."""
    keyed = docs.withColumn("_row", _row_key())
    groups = reliable_checkpoint(similar_groups(keyed.select(F.col("_row").alias("doc_id"), "text")))
    several = groups.groupBy("component_id").count().where("count > 1").select("component_id")
    members = groups.join(_keys(several), "component_id", "left_semi").select(F.col("doc_id").alias("_row"), "component_id").distinct()
    named = reliable_checkpoint(keyed.select("_row", "doc_id").distinct().join(members, "_row"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = reliable_checkpoint(named.groupBy("component_id").agg(F.min(order)["_row"].alias("_row")).select("_row"))
    repeated = groups.groupBy(F.col("doc_id").alias("_row")).count().where("count > 1").select("_row")
    again = reliable_checkpoint(repeated.join(first, "_row", "left_semi"))
    left_out = named.select("_row").join(first, "_row", "left_anti").union(again)
    one_each = keyed.join(_keys(again), "_row", "left_semi").dropDuplicates(["_row"])
    return keyed.join(_keys(left_out), "_row", "left_anti").unionByName(one_each).drop("_row")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret replaced by a mask."""
    keyed = docs.withColumn("_row", _row_key())
    found = find_secrets(keyed.select(F.col("_row").alias("doc_id"), "text")).where("size(secrets) > 0")
    found = reliable_checkpoint(found.select(F.col("doc_id").alias("_row"), "secrets").dropDuplicates(["_row"]))
    touched = _keys(found.select("_row"))

    def step(done: Column, s: Column) -> Column:
        between = F.col("text").substr(done["at"] + 1, F.greatest(s["begin"] - done["at"], F.lit(0)))
        masked = F.concat(done["out"], between, F.when(s["begin"] >= done["at"], MASK).otherwise(""))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), masked.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("secrets", start, step, lambda done: F.concat(done["out"], F.col("text").substr(done["at"] + 1, F.length("text"))))
    changed = keyed.join(touched, "_row", "left_semi").join(found, "_row").withColumn("text", masked)
    changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return keyed.join(touched, "_row", "left_anti").select(*docs.columns).unionByName(changed.select(*docs.columns))


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn towards flatter shares of source, language and topic."""
    keyed = docs.withColumn("_row", _row_key())
    drawn = mix_texts(keyed.select(F.col("_row").alias("doc_id"), "text", "lang", "source", layout_topic(F.col("text")).alias("topic")))
    left_out = _keys(drawn.where("not sampled").select(F.col("doc_id").alias("_row")))
    return keyed.join(left_out, "_row", "left_anti").drop("_row")


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Slices of all documents in windows of 4,096 tokens."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("similarity join", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", sample_mixture),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
