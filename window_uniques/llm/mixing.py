"""Sampling a corpus to target shares of several groupings at once.

Iterative proportional fitting rakes the token totals of all cells (one for each
combination of source, language and topic) until every grouping's marginal meets its
target.  A cell's fitted over its actual tokens is the relative chance of its texts.
One factor scales all chances.  The targets come before the size of the sample: where
the wanted size would need a chance above one, the whole sample is made smaller, so that
every cell keeps its share.  Each text is then drawn by the hash of its id.

Only cell totals take part in the fitting, and they are aggregated before any
shuffle, so one source may hold any share of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from window_uniques.session import reliable_checkpoint

SPACES = " \t\n\x0b\x0c\r"
NO_VALUE = "(none)"
#: By default small groups get up to this many times their actual share.  The more they
#: get, the smaller the sample, as no text can be drawn more than once.
MOST_LIFT = 1.15
#: Largest share of all tokens that the sample should have.
KEPT_SHARE = 0.8
MOST_ROUNDS = 20
TOLERANCE = 0.005


def count_words(text: Column) -> Column:
    spaced = F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES))
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def layout_topic(text: Column) -> Column:
    """A coarse topic by what a text is made of: tables, markup, figures or prose."""
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda characters: (F.length(text) - F.length(F.translate(text, characters, ""))) / size
    return (
        F.when(F.coalesce(F.length(text), F.lit(0)) == 0, "none")
        .when(share("|\t") > 0.03, "tables")
        .when(share("#*$%&<>{}\\") > 0.05, "markup")
        .when(share("0123456789") > 0.1, "figures")
        .otherwise("prose")
    )


def even_targets(cells: DataFrame, grouping: str, most_lift: float = MOST_LIFT) -> DataFrame:
    """Target share of each value of a grouping: small groups grow by ``most_lift``, large ones pay for it."""
    sizes = reliable_checkpoint(cells.groupBy(grouping).agg(F.sum("tokens").cast("double").alias("size")))
    total, squares = sizes.agg(F.sum("size"), F.sum(F.col("size") ** 2)).first()
    weight = F.col("size") * ((total or 1.0) / (squares or 1.0))  # 1 for a typical token's group
    return sizes.select(grouping, (F.col("size") * F.greatest(most_lift - (most_lift - 1) * weight, F.lit(0.5))).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Fit ``tokens`` of ``cells`` to the targets of every grouping; adds ``fitted``.

    Each target table has its grouping's column and ``target``, a weight of any
    scale.  Group values must not be null; those without a target keep nothing.  The fit stops when no marginal is
    off by more than ``TOLERANCE``, or after ``MOST_ROUNDS`` if the targets cannot all
    be met.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    fixed = {}
    for name, table in targets.items():
        present = table.join(cells.where("tokens > 0").select(name).distinct(), name, "left_semi")
        whole = float(present.agg(F.sum("target")).first()[0] or 1)
        fixed[name] = reliable_checkpoint(present.select(name, (F.col("target") / whole * total).alias("target")))
    fitted = cells.withColumn("fitted", F.col("tokens").cast("double"))
    for _ in range(MOST_ROUNDS):
        off = [F.lit(0.0), F.lit(0.0)]
        for name, table in fixed.items():
            now = fitted.groupBy(name).agg(F.sum("fitted").alias("now")).join(table, name, "left")
            step = F.when(F.col("now") > 0, F.coalesce("target", F.lit(0.0)) / F.col("now")).otherwise(1.0)
            fitted = fitted.join(now.select(name, step.alias(f"by_{name}")), name).withColumn("fitted", F.col("fitted") * F.col(f"by_{name}"))
            off.append(F.abs(F.col(f"by_{name}") - 1))
        fitted = reliable_checkpoint(fitted.withColumn("off", F.greatest(*off)).drop(*(f"by_{name}" for name in fixed)))
        worst = fitted.where("fitted > 0").agg(F.max("off")).first()[0] or 0
        fitted = fitted.drop("off")
        if worst <= TOLERANCE:
            break
    return fitted


def common_factor(cells: DataFrame, share: float) -> float:
    """Factor on all relative chances: ``share`` of all tokens, or the most that leaves no chance above one."""
    most = cells.where("tokens > 0").agg(F.max(F.col("fitted") / F.col("tokens"))).first()[0]
    return min(share, 1 / most) if most else share


def mix_texts(docs: DataFrame, targets: dict[str, DataFrame] | None = None, share: float = KEPT_SHARE, groupings=("source", "lang", "topic")) -> DataFrame:
    """Chance and draw of every row of ``docs`` so that the sample meets the targets.

    ``docs`` has ``doc_id``, ``text`` and the grouping columns.  Returns ``doc_id``,
    the groupings, ``tokens`` (words), ``probability``, ``sampled`` and ``sample_share``, the share
    of all tokens that the sample is expected to have: ``share``, or less where the targets ask for
    more of a group than there is.  Null group
    values form the group ``NO_VALUE``; texts without words are always drawn, as they weigh nothing.
    The same id is always drawn alike, so repeated rows stay or go together.  An empty
    table gives no rows.
    """
    named = (F.coalesce(F.col(name).cast("string"), F.lit(NO_VALUE)).alias(name) for name in groupings)
    rows = reliable_checkpoint(docs.select("doc_id", *named, count_words(F.col("text")).alias("tokens")))
    cells = reliable_checkpoint(rows.groupBy(*groupings).agg(F.sum("tokens").alias("all")).withColumnRenamed("all", "tokens"))
    fitted = rake(cells, targets or {name: even_targets(cells, name) for name in groupings})
    factor = common_factor(fitted, share)
    chance = F.least(F.lit(1.0), F.lit(factor) * F.col("fitted") / F.greatest("tokens", F.lit(1)))
    placed = rows.join(fitted.select(*groupings, chance.alias("chance")), list(groupings))
    placed = placed.withColumn("probability", F.when(F.col("tokens") > 0, F.col("chance")).otherwise(1.0))
    draw = F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return placed.select("doc_id", *groupings, "tokens", "probability", (draw < F.col("probability")).alias("sampled"), F.lit(factor).alias("sample_share"))


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampling chances of all documents for flatter shares of source, language and topic."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return mix_texts(docs.withColumn("topic", layout_topic(F.col("text"))))
