"""From raw messages to countable frames: decode, validate, stamp, dedup.

``decode_frames`` parses each message value once.  The inputs of the frame
rules (trimmed text, field types, ``ts`` as a decimal) are computed once, in
projections where Spark shares common subexpressions.  The parsed document
and the reject reason are each produced by a generator (``explode`` of a
one-element array): a later filter on the reason stays above them instead of
being pushed down with copies of the JSON parse inside every predicate, which
measured six times slower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_uniques.functions import json_frames as J

MESSAGE_ID = ("topic", "partition", "offset")


def decode_frames(
    messages: DataFrame,
    value: str = "value",
    on_malformed: str = "reject",
    id_field: str = "uid",
    time_field: str = "ts",
) -> DataFrame:
    """Add ``uid``, ``ts`` and ``reject_reason`` to every message.

    ``id_field`` and ``time_field`` name the top-level JSON fields that hold
    the user and the event second (exact, case-sensitive names); the output
    columns are always ``uid`` and ``ts``.  ``on_malformed="fail"`` stops the
    job at the first malformed value instead of rejecting it.
    """
    for name in (id_field, time_field):
        if not name or "'" in name:
            raise ValueError(f"unsupported field name: {name!r}")
    if on_malformed not in ("reject", "fail"):
        raise ValueError("on_malformed must be 'reject' or 'fail'")
    keep = [c for c in messages.columns if c not in ("uid", "ts", "reject_reason")]
    # Every intermediate is computed once, in projections (where Spark shares
    # common subexpressions); the two generators only read columns.
    texts = messages.select(*keep, J.document_text(F.col(value)).alias("_text"))
    parsed = texts.select(*keep, "_text", F.explode(F.array(J.parse_wrapped(F.col("_text")))).alias("_doc"))
    fields = parsed.select(
        *keep,
        "_text",
        J.is_single_document(F.col("_doc"), F.col("_text")).alias("_single"),
        F.try_variant_get("_doc", f"$[0]['{id_field}']", "variant").alias("_uid_v"),
        F.try_variant_get("_doc", f"$[0]['{time_field}']", "variant").alias("_ts_v"),
    )
    typed = fields.select(
        *keep,
        "_text",
        "_single",
        "_uid_v",
        F.schema_of_variant("_uid_v").alias("_uid_type"),
        F.schema_of_variant("_ts_v").alias("_ts_type"),
        J.ts_number(F.col("_ts_v")).alias("_ts_num"),
    )
    reason = J.reject_reason_of(
        F.col(value), F.col("_text"), F.col("_single"), F.col("_uid_v"),
        F.col("_uid_type"), F.col("_ts_type"), F.col("_ts_num"),
    )
    if on_malformed == "fail":
        reason = F.when(
            reason == "malformed",
            F.raise_error(F.concat(F.lit("malformed log frame: "), F.col(value))),
        ).otherwise(reason)
    # The reason is also produced by a generator, so a later filter on it is
    # evaluated on the computed column instead of re-deriving it below.
    reasoned = typed.select(
        *keep, "_uid_v", "_ts_num", F.explode(F.array(reason.cast("string"))).alias("reject_reason")
    )
    valid = F.col("reject_reason").isNull()
    return reasoned.select(
        *keep,
        F.when(valid, J.uid_text(F.col("_uid_v"))).alias("uid"),
        F.when(valid, F.floor("_ts_num").cast("long")).alias("ts"),
        "reject_reason",
    )


def validate_frames(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded messages into (valid frames, rejected messages)."""
    valid = decoded.filter(F.col("reject_reason").isNull())
    rejected = decoded.filter(F.col("reject_reason").isNotNull())
    return valid, rejected


def with_event_time(valid: DataFrame) -> DataFrame:
    """Event time from the payload second (not from arrival)."""
    return valid.withColumn("event_time", F.timestamp_seconds("ts"))


def valid_frames(messages: DataFrame, value: str = "value") -> DataFrame:
    """Decode, keep countable frames and stamp their event time."""
    valid, _ = validate_frames(decode_frames(messages, value))
    return with_event_time(valid.drop("reject_reason"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message; a topic export may deliver a message twice.

    Rows with the same message id are copies, equal in every column.  Comparing all
    columns lets Spark aggregate by hashing instead of sorting the topic.
    """
    return messages.dropDuplicates()


def dedup_frames(frames: DataFrame, order_by=("timestamp", "partition", "offset")) -> DataFrame:
    """One row per (uid, ts): the first frame by ``order_by`` survives.

    With ``order_by=None`` the survivor is the smallest row by its other
    columns (a fixed choice, for frames without arrival positions).  Batch
    only.  The survivor is picked with ``min`` over a struct, which Spark
    aggregates partially before the shuffle, so a uid that sends many frames
    in one second collapses map-side instead of landing in one task.  For
    streams use ``drop_repeated_frames``.
    """
    order_by = tuple(order_by or ())
    carried = [c for c in frames.columns if c not in ("uid", "ts") and c not in order_by]
    if not order_by and not carried:
        return frames.select("uid", "ts").dropDuplicates()
    first = F.min(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in carried]))
    return (
        frames.groupBy("uid", "ts")
        .agg(first.alias("_first"))
        .select("uid", "ts", "_first.*")
    )


def drop_repeated_frames(frames: DataFrame) -> DataFrame:
    """Streaming dedup on (uid, event second); the survivor within a batch is arbitrary."""
    return frames.dropDuplicates(["uid", "ts"])


def drop_blank_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep lines holding at least one character other than white space."""
    return lines.filter(~J.is_blank(F.col(value)))
