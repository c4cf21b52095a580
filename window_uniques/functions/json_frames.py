"""Decoding of JSON log frames into ``uid``, ``ts`` and a reject reason.

A log frame is one JSON object; only its top-level ``uid`` (the user) and
``ts`` (event time in epoch seconds) are read.  Decoding uses Spark's
VARIANT type: ``try_parse_json`` rejects malformed text, single quotes and
repeated keys, and keeps enough type information to tell a missing field from
a JSON null or a mistyped value.  The value is parsed inside a JSON array that
its own hash closes, so text after the first document is rejected too.

The reject reason is the first rule that matches, or null for a countable
frame:

==============  ============================================================
``blank``       the value is null, empty or only white space
``malformed``   the value is not one valid JSON document
``missing_uid`` the document is not an object, or has no field ``uid``
``missing_ts``  there is no field ``ts``
``bad_uid``     ``uid`` is JSON null, an object or an array
``bad_ts``      ``ts`` is not a JSON number, or is below 0, or is at least
                253402300800 (year 10000; catches millisecond values)
==============  ============================================================

For valid frames ``uid`` is the string unchanged, or a number's decimal text
(so ``1042`` and ``"1042"`` are one user), and ``ts`` is the number truncated
to whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("blank", "malformed", "missing_uid", "missing_ts", "bad_uid", "bad_ts")

# First second that is no longer in year 9999 (UTC).
TS_UPPER_BOUND = 253402300800

_NUMERIC_TS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

# Any character other than space, tab, \n, \r, \f and \x0B.
VISIBLE_PATTERN = r"[^ \t\n\r\f\x0b]"

# White space ignored around a JSON document (as Java's \s).
SURROUNDING_WHITESPACE = " \t\n\r\f\x0b"


def is_blank(value: Column) -> Column:
    return value.isNull() | ~value.rlike(VISIBLE_PATTERN)


def document_text(value: Column) -> Column:
    """The value without surrounding white space: the text parsed as JSON."""
    return F.btrim(value, F.lit(SURROUNDING_WHITESPACE))


def parse_wrapped(text: Column) -> Column:
    """Parse already-trimmed text as ``[<text>,<hash of the text>]``, as VARIANT.

    The parser reads one document and ignores whatever follows it.  Text after
    the value's own document breaks the array, adds an element, or closes the array
    before the hash; ``is_single_document`` notices each.  Fields are read from
    element 0.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_single_document(wrapped: Column, text: Column) -> Column:
    """Whether ``parse_wrapped(text)`` found exactly one document before the hash."""
    closed = F.try_variant_get(wrapped, "$[1]", "long").eqNullSafe(F.xxhash64(text))
    return wrapped.isNotNull() & closed & F.try_variant_get(wrapped, "$[2]", "variant").isNull()


def reject_reason_of(
    value: Column,
    text: Column,
    single: Column,
    uid_v: Column,
    uid_type: Column,
    ts_type: Column,
    ts_num: Column,
) -> Column:
    """``reject_reason`` from precomputed parts (see ``decode_frames``): the trimmed
    text, whether it holds one document, the uid field and the types of both
    fields, and ``ts`` as a decimal."""
    ts_numeric = ts_type.isin(*_NUMERIC_TS) | ts_type.startswith("DECIMAL")
    return (
        F.when(value.isNull() | (text == ""), F.lit("blank"))
        .when(~single, F.lit("malformed"))
        .when(uid_type.isNull(), F.lit("missing_uid"))
        .when(ts_type.isNull(), F.lit("missing_ts"))
        .when(
            F.is_variant_null(uid_v) | uid_type.startswith("OBJECT") | uid_type.startswith("ARRAY"),
            F.lit("bad_uid"),
        )
        .when(
            ~ts_numeric | ts_num.isNull() | (ts_num < 0) | (ts_num >= F.lit(TS_UPPER_BOUND)),
            F.lit("bad_ts"),
        )
    )


def ts_number(ts_v: Column) -> Column:
    """``ts`` as an exact decimal (null if it does not fit)."""
    return F.try_variant_get(ts_v, "$", "decimal(38,18)")


def uid_text(uid_v: Column) -> Column:
    """``uid`` as text: a string unchanged, a number as its decimal text."""
    return F.try_variant_get(uid_v, "$", "string")
