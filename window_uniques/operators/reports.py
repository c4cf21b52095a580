"""Report messages: window labels, the JSON report value, and the reverse
direction -- decoding report messages written by an earlier counting system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_uniques.functions import json_frames as J
from window_uniques.functions import labels as L

KEY_PATTERN = r"^\[Users@([0-9]+)/([0-9]+)\]\z"
# Last second that a timestamp can hold.
LAST_SECOND = 9_223_372_036_854


def label_windows(counts: DataFrame, pattern=None, millis_of_day: bool = True, tz: str = "UTC") -> DataFrame:
    """Add ``label`` = ``From: <start>, To: <end>`` to a table of window counts."""
    start = F.unix_seconds("window_start")
    end = F.unix_seconds("window_end")
    return counts.withColumn(
        "label", L.window_label(start, end, pattern=pattern, millis_of_day=millis_of_day, tz=tz)
    )


def render_report(counts: DataFrame, **label_options) -> DataFrame:
    """Report messages: key ``[Users@S/E]``, value ``{"Window":"<label>","users":n}``."""
    labelled = label_windows(counts, **label_options)
    return labelled.select(
        "window_start",
        L.report_key(F.unix_seconds("window_start"), F.unix_seconds("window_end")).alias("key"),
        F.to_json(F.struct(F.col("label").alias("Window"), F.col("users").alias("users"))).alias("value"),
    )


def parse_reports(reports: DataFrame) -> DataFrame:
    """Decode report messages; ``defect`` is 'bad_key', 'bad_value' or null.

    A usable message has key ``[Users@S/E]`` (non-negative whole seconds) and
    a JSON object value with a string ``Window`` and an integer ``users``.
    """
    m = F.regexp_extract("key", KEY_PATTERN, 1)
    n = F.regexp_extract("key", KEY_PATTERN, 2)
    seconds = lambda digits: F.when(digits.try_cast("long") <= LAST_SECOND, digits.try_cast("long"))
    start, end = seconds(m), seconds(n)
    parsed = reports.select(
        "*",
        start.alias("_s"),
        end.alias("_e"),
        F.explode(F.array(J.parse_wrapped(J.document_text(F.col("value"))))).alias("_doc"),
    ).select(
        "*",
        F.try_variant_get("_doc", "$[0].Window", "variant").alias("_wv"),
        F.try_variant_get("_doc", "$[0].users", "variant").alias("_uv"),
    )
    good_value = (
        J.is_single_document(F.col("_doc"), J.document_text(F.col("value")))
        & (F.schema_of_variant("_wv") == "STRING")
        & (F.schema_of_variant("_uv") == "BIGINT")
    )
    defect = (
        F.when(F.col("key").isNull() | F.col("_s").isNull() | F.col("_e").isNull(), F.lit("bad_key"))
        .when(F.col("value").isNull() | ~F.coalesce(good_value, F.lit(False)), F.lit("bad_value"))
    )
    ok = defect.isNull()
    keep = [c for c in reports.columns]
    return parsed.select(
        *keep,
        defect.cast("string").alias("defect"),
        F.when(ok, F.timestamp_seconds("_s")).alias("window_start"),
        F.when(ok, F.timestamp_seconds("_e")).alias("window_end"),
        F.when(ok, F.try_variant_get("_uv", "$", "long")).alias("users"),
        F.when(ok, F.try_variant_get("_wv", "$", "string")).alias("label"),
    )


def latest_report_counts(parsed: DataFrame) -> DataFrame:
    """Current count per window: the latest usable revision by (timestamp, offset)."""
    usable = parsed.filter(F.col("defect").isNull())
    latest = F.max(F.struct("timestamp", "offset", "users", "label"))
    return usable.groupBy("window_start", "window_end").agg(
        latest.alias("_l"), F.count(F.lit(1)).alias("revisions")
    ).select(
        "window_start", "window_end", "_l.users", "_l.label", "revisions"
    )
