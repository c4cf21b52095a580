"""Quality rules: fixed limits, then robust multivariate outliers by language and source.

Every text is described by a few statistics.  Texts that are short or mostly
repeated word triples fail outright.  The others are compared with their own
language and source: the minimum-covariance-determinant estimate of location and
scatter is fitted to the transformed statistics, and texts beyond a Mahalanobis
distance are rejected.  Everything is built-in column functions and aggregates.

The estimate takes concentration steps: keep the three quarters of a group that lie
closest, refit mean and covariance on them, repeat.  Such steps end in the nearest
minimum, so they begin from several robust guesses: quartile ranges without correlations,
correlations of values that are bent at the tails, and those of mere directions.  After one step each group goes
on with the guess whose covariance has the smallest determinant.  Every language and source has its own estimate.  One of
few texts is uncertain, so it is drawn towards its language's, and that towards the
whole table's, the more the fewer texts there are.  Only sums and quantile sketches of a group are
shuffled, so a source may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from window_uniques.session import reliable_checkpoint

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: Transformed statistics, each with the scale below which differences do not matter.
FEATURES = {
    "log_words": 0.7,
    "word_length": 0.15,
    "symbol_share": 0.25,
    "line_repeats": 0.25,
    "word_repeats": 0.15,
}
#: Share of a group that the estimate is fitted to.
CORE = 0.75
#: Makes the covariance of that share consistent for normal data of five dimensions.
CORE_FACTOR = 1.42
#: Squared distance beyond which a text is rejected: one normal text in 100,000 lies farther off.
MOST_DISTANCE = 30.9
#: Texts at which a group's own estimate weighs as much as the wider group's.
EVEN_WEIGHT = 200
STEPS = 3
#: Robust first guesses of a group's covariance.
STARTS = ("ranges", "bent", "directions")
#: Parts that each group's rows are dealt into where they meet the group's figures.
SPREAD = 64


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text has twice or more."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = lambda x, i: x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"])
            return F.sort_array(F.transform(F.filter(s, same), lambda x: x["i"]))

        def total(at: Column) -> Column:
            steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(_let(_let(ordered, repeated), total))

    def triples(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    return _let(words, lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(_let(triples(w), covered)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics that the rules use to ``docs(text, ...)``; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    bare = lambda x: F.translate(x, SPACES, "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(bare(x)) > 0)
    words = F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")
    counts = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    return docs.withColumns(
        {
            "counted": counts,
            "word_chars": F.length(bare(text)).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        }
    )


def _features() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "log_words": F.log(n),
        "word_length": F.log(F.greatest(F.col("word_chars") / n, F.lit(0.5))),
        "symbol_share": F.log1p(10 * F.col("n_symbols") / n),
        "line_repeats": F.log1p(F.col("n_dup_lines").cast("double")) / 2,
        "word_repeats": F.sqrt(F.col("n_repeat_words") / n),
    }


def _factored(moments: DataFrame) -> DataFrame:
    """Add the Cholesky factor of each group's covariance, floored by the features' scales."""
    names = list(FEATURES)
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            cross = sum((F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}") for c in names[:j]), F.lit(0.0))
            if i == j:
                value = F.sqrt(F.greatest(F.col(f"v_{a}_{a}") * CORE_FACTOR + FEATURES[a] ** 2 - cross, F.lit(FEATURES[a] ** 2)))
            else:
                value = (F.col(f"v_{a}_{b}") * CORE_FACTOR - cross) / F.col(f"l_{b}_{b}")
            moments = moments.withColumn(f"l_{a}_{b}", value)
    return moments.drop(*(f"v_{a}_{b}" for i, a in enumerate(names) for b in names[: i + 1]))


def _join_groups(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """Add the columns of ``groups``, one row for each value of ``keys``, with a large group's rows spread over many tasks."""
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int"))
    copies = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return spread.join(copies, [*keys, "_part"]).drop("_part")


def _distances(rows: DataFrame, estimates: DataFrame, *keys: str) -> DataFrame:
    """Add each row's squared Mahalanobis distance from its group's estimate."""
    names = list(FEATURES)
    joined = _join_groups(rows, estimates, *keys)
    for i, a in enumerate(names):
        ahead = sum((F.col(f"l_{a}_{b}") * F.col(f"z_{b}") for b in names[:i]), F.lit(0.0))
        joined = joined.withColumn(f"z_{a}", (F.col(a) - F.col(f"m_{a}") - ahead) / F.col(f"l_{a}_{a}"))
    return joined.withColumn("distance", sum((F.col(f"z_{a}") ** 2 for a in names), F.lit(0.0))).select(*rows.columns, "distance")


def _pairs() -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(FEATURES) for b in list(FEATURES)[: i + 1]]


def _correlation(a: str, b: str) -> Column:
    """Correlation of two columns; zero where one of them is constant."""
    return F.coalesce(F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)), F.lit(0.0))


def _first_guesses(rows: DataFrame) -> DataFrame:
    """One estimate for every group of ``peers`` and each of ``STARTS``: medians with different covariances."""
    quarters = {a: F.percentile_approx(a, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000) for a in FEATURES}
    middle = rows.groupBy("peers").agg(*(q.alias(f"q_{a}") for a, q in quarters.items()))
    width = lambda a: F.greatest((F.col(f"q_{a}")[2] - F.col(f"q_{a}")[0]) / 1.349, F.lit(FEATURES[a] / 10))
    middle = reliable_checkpoint(middle.select("peers", *(F.col(f"q_{a}")[1].alias(f"m_{a}") for a in FEATURES), *(width(a).alias(f"s_{a}") for a in FEATURES)))
    scaled = _join_groups(rows, middle, "peers").select("peers", *(((F.col(a) - F.col(f"m_{a}")) / F.col(f"s_{a}")).alias(a) for a in FEATURES))
    length = F.sqrt(sum((F.col(a) ** 2 for a in FEATURES), F.lit(1e-12)))
    bent = scaled.select("peers", *(F.tanh(a).alias(f"b_{a}") for a in FEATURES), *((F.col(a) / length).alias(f"d_{a}") for a in FEATURES))
    related = bent.groupBy("peers").agg(*(_correlation(f"{k}_{a}", f"{k}_{b}").alias(f"{k}_{a}_{b}") for k in "bd" for a, b in _pairs() if a != b))
    known = middle.join(related, "peers")
    guesses = []
    for start in STARTS:
        between = lambda a, b: F.lit(1.0 if a == b else 0.0) if a == b or start == "ranges" else F.col(f"{start[0]}_{a}_{b}")
        scatter = ((between(a, b) * F.col(f"s_{a}") * F.col(f"s_{b}") / CORE_FACTOR).alias(f"v_{a}_{b}") for a, b in _pairs())
        guesses.append(F.struct(F.lit(start).alias("start"), *scatter))
    return known.select("peers", *(f"m_{a}" for a in FEATURES), F.explode(F.array(*guesses)).alias("g")).select("peers", *(f"m_{a}" for a in FEATURES), "g.*")


def _concentrated(rows: DataFrame, estimates: DataFrame, *keys: str) -> DataFrame:
    """Refit every estimate on the ``CORE`` of its rows that lie closest to it."""
    placed = _distances(rows, reliable_checkpoint(_factored(estimates)), *keys)
    edge = placed.groupBy(*keys).agg(F.percentile_approx("distance", F.lit(CORE), F.lit(1000)).alias("edge"))
    core = _join_groups(placed, edge, *keys).where("distance <= edge")
    return core.groupBy(*keys).agg(
        *(F.avg(a).alias(f"m_{a}") for a in FEATURES), *(F.covar_pop(a, b).alias(f"v_{a}_{b}") for a, b in _pairs()), (F.count("*") / CORE).alias("n")
    )


def _robust_estimates(rows: DataFrame) -> DataFrame:
    """Location, scatter and ``n`` texts of every group of ``peers`` by the smallest determinant."""
    tried = rows.withColumn("start", F.explode(F.array(*(F.lit(s) for s in STARTS))))
    first = reliable_checkpoint(_concentrated(tried, _first_guesses(rows), "peers", "start"))
    size = sum((F.log(f"l_{a}_{a}") for a in FEATURES), F.lit(0.0))  # half the determinant's logarithm
    best = _factored(first).groupBy("peers").agg(F.min(F.struct(size.alias("size"), "start")).alias("b")).select("peers", "b.start")
    estimates = first.join(best, ["peers", "start"]).drop("start")
    for _ in range(STEPS - 1):
        estimates = _concentrated(rows, estimates, "peers")
    return reliable_checkpoint(estimates)


def _drawn_to(estimates: DataFrame, wider: DataFrame) -> DataFrame:
    """Mix each estimate with that of its group in ``wider``, by its number of texts."""
    names = list(FEATURES)
    around = wider.select(F.col("peers").alias("within"), *(F.col(c).alias(f"w_{c}") for c in wider.columns if c[:2] in ("m_", "v_")))
    own = F.col("n") / (F.col("n") + EVEN_WEIGHT)
    mixed = lambda c: own * F.col(c) + (1 - own) * F.col(f"w_{c}")
    apart = lambda a: F.col(f"m_{a}") - F.col(f"w_m_{a}")
    scatter = ((mixed(f"v_{a}_{b}") + own * (1 - own) * apart(a) * apart(b)).alias(f"v_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1])
    return estimates.join(around, "within").select("peers", *(mixed(f"m_{a}").alias(f"m_{a}") for a in names), *scatter)


def judge_texts(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs(doc_id, text, lang, source)``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, distance, kept``.  ``base_failed`` marks texts
    under 50 words (null and empty ones too) or with over half their words in
    repeated triples; ``kept`` is false for these and for outliers.  Null languages
    and sources form groups of their own; small groups
    lean on their language's estimate.  Repeated rows are judged alike; an empty table gives none.
    """
    docs = docs.select("doc_id", "text", "lang", "source")
    rows = text_statistics(docs).select(
        "doc_id", "lang", "source", "counted.n_words", "word_chars", "n_symbols", "n_dup_lines", "counted.n_repeat_words"
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = reliable_checkpoint(rows.withColumn("base_failed", failed))
    language = F.xxhash64(F.lit("language"), F.to_json(F.struct("lang")))
    own = F.xxhash64(F.lit("source"), F.to_json(F.struct("lang", "source")))
    candidates = rows.where("not base_failed").withColumns({"peers": own, "language": language, **_features()})
    each = candidates.withColumn("peers", F.explode(F.array("peers", "language", F.lit(0).cast("long")))).select("doc_id", "peers", *FEATURES)
    estimates = _robust_estimates(each)
    families = reliable_checkpoint(candidates.select("peers", F.col("language").alias("within")).distinct())
    languages = families.select(F.col("within").alias("peers"), F.lit(0).cast("long").alias("within")).distinct()
    whole = F.broadcast(estimates.where("peers = 0"))  # one row
    languages = _drawn_to(estimates.join(languages, "peers"), whole)
    judged = _distances(candidates, reliable_checkpoint(_factored(_drawn_to(estimates.join(families, "peers"), languages))), "peers")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    out = judged.select(*columns, "distance", (F.col("distance") <= MOST_DISTANCE).alias("kept"))
    return out.unionByName(rows.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the statistics behind the verdict."""
    judged = judge_texts(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
