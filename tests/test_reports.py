"""Window labels, report messages and decoding of earlier report messages."""

from __future__ import annotations

from pyspark.sql import functions as F

from window_uniques.functions import labels as L
from window_uniques.operators import reports as R

T = 1542105600


def _counts(spark):
    return spark.createDataFrame([(T, T + 60, 23), (T + 60, T + 120, 27)], "s long, e long, users long").select(
        F.timestamp_seconds("s").alias("window_start"), F.timestamp_seconds("e").alias("window_end"), "users"
    )


def test_report_values_with_and_without_millis(spark):
    short = [r.value for r in R.render_report(_counts(spark), millis_of_day=False).orderBy("window_start").collect()]
    assert short == [
        '{"Window":"From: Tuesday,November 13,2018 10:40:00, To: Tuesday,November 13,2018 10:41:00","users":23}',
        '{"Window":"From: Tuesday,November 13,2018 10:41:00, To: Tuesday,November 13,2018 10:42:00","users":27}',
    ]
    full = R.render_report(_counts(spark)).orderBy("window_start").collect()
    assert full[0].value == (
        '{"Window":"From: Tuesday,November 13,2018 10:40:00:38400000, '
        'To: Tuesday,November 13,2018 10:41:00:38460000","users":23}'
    )
    assert full[1].value.endswith('10:42:00:38520000","users":27}')
    assert full[0].key == "[Users@1542105600/1542105660]"


def test_custom_pattern_at_midnight_of_a_one_digit_day(spark):
    df = spark.createDataFrame([(1709596800,)], "s long")
    got = df.select(L.bound_text(F.col("s"), pattern="yyyy-MM-d 'at' H:mm:ss", millis_of_day=False).alias("t")).first().t
    assert got == "2024-03-5 at 0:00:00"


def test_labels_keep_hours_that_the_session_zone_skips(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(1520735400,)], "s long")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(L.bound_text(F.col("s")).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == "Sunday,March 11,2018 02:30:00:9000000"


def test_odd_report_keys_are_flagged(spark):
    keys = ["[Users@9223372036855/9223372036856]", "[Users@60/120]\n", "[Users@60/120]"]
    value = '{"Window":"w","users":1}'
    rows = [(k, value, "t", 0, i, None) for i, k in enumerate(keys)]
    reports = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, timestamp timestamp")
    got = {r.offset: r.defect for r in R.parse_reports(reports).select("offset", "defect").collect()}
    assert got == {0: "bad_key", 1: "bad_key", 2: None}


def test_labels_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        label = R.label_windows(_counts(spark)).orderBy("window_start").first().label
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert label.startswith("From: Tuesday,November 13,2018 10:40:00:38400000")


# Made-up report messages, some damaged on purpose.
REPORTS = [
    ("[Users@120/180]", '{"Window":"From: x","users":11}', 0, "2024-01-01 00:00:00"),
    ("[Users@120/180]", '{"Window":"From: y","users":14}', 2, "2024-01-01 00:00:02"),
    ("[Users@120/180]", '{"Window":"From: z","users":12}', 1, "2024-01-01 00:00:01"),
    ("[Users@-1/180]", '{"Window":"w","users":1}', 3, "2024-01-01 00:00:03"),
    ("Users@1/2", '{"Window":"w","users":1}', 4, "2024-01-01 00:00:04"),
    ("[Users@60/120]", '{"Window":"From: Thursday', 5, "2024-01-01 00:00:05"),
    ("[Users@60/120]", '{"Window":7,"users":1}', 6, "2024-01-01 00:00:06"),
    ("[Users@60/120]", '{"Window":"w","users":1.5}', 7, "2024-01-01 00:00:07"),
    ("[Users@60/120]", '{"Window":"w","users":"3"}', 8, "2024-01-01 00:00:08"),
]


def _reports(spark):
    return spark.createDataFrame(REPORTS, "key string, value string, offset long, t string").select(
        "key", "value", F.lit("users-count").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.to_timestamp("t").alias("timestamp"),
    )


def test_parse_reports_flags_defects(spark):
    got = {r.offset: r.defect for r in R.parse_reports(_reports(spark)).collect()}
    assert got == {0: None, 1: None, 2: None, 3: "bad_key", 4: "bad_key", 5: "bad_value", 6: "bad_value",
                   7: "bad_value", 8: "bad_value"}


def test_latest_revision_wins(spark):
    rows = R.latest_report_counts(R.parse_reports(_reports(spark))).collect()
    assert len(rows) == 1
    assert (rows[0].users, rows[0].label, rows[0].revisions) == (14, "From: y", 3)


def test_labels_in_a_local_zone(spark):
    label = R.label_windows(_counts(spark), millis_of_day=False, tz="Europe/Belgrade").orderBy("window_start").first().label
    assert label == "From: Tuesday,November 13,2018 11:40:00, To: Tuesday,November 13,2018 11:41:00"
