"""Generated frames decoded by Spark and by a plain-Python reference decoder."""

from __future__ import annotations

import decimal
import json
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from window_uniques.operators import frames as FR

UPPER = 253402300800


class _Dup(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup("repeated key")
    return dict(pairs)


def _const(name):
    raise ValueError(name)


def reference_decode(value):
    """(reject_reason, uid, ts) by the documented rules, using the json module."""
    if value is None or re.fullmatch(r"[ \t\n\r\f\x0b]*", value):
        return ("blank", None, None)
    try:
        text = value.strip(" \t\n\r\f\x0b")
        doc = json.loads(text, object_pairs_hook=_pairs, parse_float=decimal.Decimal, parse_constant=_const)
    except ValueError:
        return ("malformed", None, None)
    if not isinstance(doc, dict) or "uid" not in doc:
        return ("missing_uid", None, None)
    if "ts" not in doc:
        return ("missing_ts", None, None)
    uid, ts = doc["uid"], doc["ts"]
    if uid is None or isinstance(uid, (dict, list)):
        return ("bad_uid", None, None)
    if isinstance(ts, bool) or not isinstance(ts, (int, decimal.Decimal)) or ts < 0 or ts >= UPPER:
        return ("bad_ts", None, None)
    text = uid if isinstance(uid, str) else str(uid)
    return (None, text, int(math.floor(ts)))


# Made-up field values, valid and broken.
uid_values = st.one_of(
    st.text(alphabet="abcdefABCDEF0123456789 äß-", max_size=8),
    st.integers(min_value=-(10**6), max_value=10**12),
    st.none(),
    st.just({"x": 1}),
    st.just([1, 2]),
)
ts_values = st.one_of(
    st.integers(min_value=-5, max_value=2 * UPPER),
    st.decimals(min_value=0, max_value=2_000_000_000, places=3, allow_nan=False),
    st.none(),
    st.booleans(),
    st.text(alphabet="0123456789", min_size=1, max_size=10),
)


@st.composite
def frames(draw):
    fields = []
    if draw(st.booleans()) or draw(st.booleans()):
        fields.append(("uid", json.dumps(draw(uid_values), ensure_ascii=draw(st.booleans()))))
    if draw(st.booleans()) or draw(st.booleans()):
        ts = draw(ts_values)
        fields.append(("ts", str(ts) if isinstance(ts, decimal.Decimal) else json.dumps(ts)))
    if draw(st.booleans()):
        fields.append(("ev", json.dumps(draw(st.text(max_size=5)))))
    fields = draw(st.permutations(fields))
    if draw(st.integers(0, 9)) == 0 and fields:
        fields = list(fields) + [fields[0]]  # repeated key
    text = "{" + ",".join(f'"{k}":{v}' for k, v in fields) + "}"
    damage = draw(st.integers(0, 12))
    if damage == 0:
        text = text[: max(1, len(text) // 2)]
    elif damage == 1:
        text = text.replace('"', "'")
    elif damage == 2:
        text = "[" + text + "]"
    elif damage == 3:
        text = draw(st.sampled_from(["  ", "\f", "\x0b ", "\n"])) + text + draw(st.sampled_from(["\t", "\r\n", "\x0b"]))
    elif damage == 4:
        text = text + " x"
    elif damage == 6:
        text = text + draw(st.sampled_from(["", ",", " "])) + text
    elif damage == 5:
        text = draw(st.sampled_from(["", "   ", "null", "true", "12"]))
    return text


@settings(max_examples=10, deadline=None)
@given(st.lists(frames(), min_size=1, max_size=40))
def test_spark_matches_reference_decoder(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, value string")
    got = {r.id: (r.reject_reason, r.uid, r.ts) for r in FR.decode_frames(df).collect()}
    for i, v in enumerate(values):
        assert got[i] == reference_decode(v), v
