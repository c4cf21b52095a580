"""Decoding rules for log frames (reasons, uid text, ts truncation)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from window_uniques.operators import frames as FR

# Made-up log frames, one per rule; not real traffic.
CASES = [
    ('{"uid":"a","ts":1542105600,"geo":{"tags":[1,2]}}', None, "a", 1542105600),
    ('{"uid":42,"ts":1542105600}', None, "42", 1542105600),
    ('{"uid":"","ts":1542105600}', None, "", 1542105600),
    ('{"uid":"a","ts":1542105600.9}', None, "a", 1542105600),
    ('{"uid":"a","ts":0}', None, "a", 0),
    ('{"ts":1542105600,"uid":"Gäst-1 "}', None, "Gäst-1 ", 1542105600),
    ('  {"uid":"a","ts":1.5e9}\t', None, "a", 1500000000),
    (" ", "blank", None, None),
    ("", "blank", None, None),
    (None, "blank", None, None),
    ('{"uid":"a","ts":', "malformed", None, None),
    ("{'uid':'a','ts':1}", "malformed", None, None),
    ('{"uid":"a","uid":"b","ts":1542105600}', "malformed", None, None),
    ('{"uid":"a","ts":1} trailing', "malformed", None, None),
    ('{"uid":"a","ts":1}{"uid":"b","ts":2}', "malformed", None, None),
    ('{"uid":"a","ts":1},{"uid":"b","ts":2}', "malformed", None, None),
    ('{"uid":"a","ts":1} {"x":1}', "malformed", None, None),
    ('{"ts":46576547657}', "missing_uid", None, None),
    ('{"UID":"a","ts":1542105600}', "missing_uid", None, None),
    ('[{"uid":"a","ts":1}]', "missing_uid", None, None),
    ("null", "missing_uid", None, None),
    ('{"uid":"a"}', "missing_ts", None, None),
    ('{"uid":null,"ts":1542105600}', "bad_uid", None, None),
    ('{"uid":{"x":1},"ts":1542105600}', "bad_uid", None, None),
    ('{"uid":[1],"ts":1542105600}', "bad_uid", None, None),
    ('{"uid":"a","ts":null}', "bad_ts", None, None),
    ('{"uid":"a","ts":"1542105600"}', "bad_ts", None, None),
    ('{"uid":"a","ts":true}', "bad_ts", None, None),
    ('{"uid":"a","ts":-5}', "bad_ts", None, None),
    ('{"uid":"a","ts":1542105600000}', "bad_ts", None, None),
    ('{"uid":"a","ts":253402300800}', "bad_ts", None, None),
    ('{"uid":"a","ts":253402300799}', None, "a", 253402300799),
]


def test_reject_reasons_and_values(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, value string")
    got = {r.id: r for r in FR.decode_frames(df).collect()}
    for i, (value, reason, uid, ts) in enumerate(CASES):
        row = got[i]
        assert (row.reject_reason, row.uid, row.ts) == (reason, uid, ts), value


def test_valid_and_rejected_partition_the_input(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, value string")
    valid, rejected = FR.validate_frames(FR.decode_frames(df))
    ids = sorted(r.id for r in valid.union(rejected).collect())
    assert ids == list(range(len(CASES)))
    assert valid.count() == sum(1 for c in CASES if c[1] is None)


def test_fail_mode_stops_on_malformed(spark):
    df = spark.createDataFrame([('{"uid":"a","ts":1}',), ('{"uid":',)], "value string")
    with pytest.raises(Exception, match="malformed"):
        FR.decode_frames(df, on_malformed="fail").collect()
    ok = spark.createDataFrame([('{"uid":"a","ts":1}',), (" ",)], "value string")
    assert FR.decode_frames(ok, on_malformed="fail").count() == 2


def test_event_time_from_payload(spark):
    df = spark.createDataFrame([('{"uid":"a","ts":1542105600}',)], "value string")
    row = FR.valid_frames(df).select(F.unix_seconds("event_time").alias("s")).first()
    assert row.s == 1542105600


def test_plan_parses_json_once(spark):
    df = spark.createDataFrame([('{"uid":"a","ts":1}',)], "value string")
    valid = FR.valid_frames(df).filter(F.col("uid") == "a")
    plan = valid._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_dedup_keeps_earliest_arrival(spark):
    rows = [
        ("a", 10, "2024-01-01 00:00:05", 0, 7),
        ("a", 10, "2024-01-01 00:00:01", 1, 3),
        ("a", 10, "2024-01-01 00:00:01", 0, 9),
        ("b", 10, "2024-01-01 00:00:02", 0, 1),
    ]
    df = spark.createDataFrame(rows, "uid string, ts long, t string, partition int, offset long").select(
        "uid", "ts", F.to_timestamp("t").alias("timestamp"), "partition", "offset", F.lit("log-frames").alias("topic")
    )
    got = sorted(tuple(r) for r in FR.dedup_frames(df).select("uid", "ts", "partition", "offset").collect())
    assert got == [("a", 10, 0, 9), ("b", 10, 0, 1)]


def test_other_field_names(spark):
    df = spark.createDataFrame([('{"user id":"a","t.s":7,"uid":"x"}',), ('{"uid":"a","ts":7}',)], "value string")
    got = sorted(
        (r.reject_reason or "", r.uid or "", r.ts or 0)
        for r in FR.decode_frames(df, id_field="user id", time_field="t.s").collect()
    )
    assert got == [("", "a", 7), ("missing_uid", "", 0)]
    with pytest.raises(ValueError):
        FR.decode_frames(df, id_field="it's")


def test_dedup_without_arrival_order(spark):
    df = spark.createDataFrame([("a", 1, "f2", 3), ("a", 1, "f1", 9), ("b", 1, "f1", 1)], "uid string, ts long, file_path string, line_no long")
    got = sorted(tuple(r) for r in FR.dedup_frames(df, order_by=None).select("uid", "ts", "file_path", "line_no").collect())
    assert got == [("a", 1, "f1", 9), ("b", 1, "f1", 1)]
    plain = spark.createDataFrame([("a", 1), ("a", 1)], "uid string, ts long")
    assert FR.dedup_frames(plain, order_by=None).count() == 1


def test_text_after_the_document_is_malformed(spark):
    frame = '{"uid":"a","ts":1542105600}'
    values = [frame + "] garbage", frame + "],[1", frame + "]", frame + "," + frame, frame + "]]", frame]
    decoded = FR.decode_frames(spark.createDataFrame([(v,) for v in values], "value string"))
    got = {r.value: r.reject_reason for r in decoded.collect()}
    assert got == {v: None if v == frame else "malformed" for v in values}


def test_only_six_characters_are_blank(spark):
    rows = spark.createDataFrame([("\u2028",), (" \u0085",), (" \t\x0b",), ("",), (None,), ("x",)], "value string")
    assert {r.value for r in FR.drop_blank_lines(rows).collect()} == {"\u2028", " \u0085", "x"}
