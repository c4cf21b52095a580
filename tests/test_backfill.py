"""Backfill and log-folder streaming over raw plain and gzip files."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from window_uniques.plans.archive import backfill
from window_uniques.streaming import jobs as J

T = 1542105600

# Made-up log files: one gzip with Windows line ends, one plain with defects.
GZ_LINES = [f'{{"uid":"a","ts":{T}}}', f'{{"uid":"b","ts":{T + 5}}}', "", f'{{"uid":"a","ts":{T + 70}}}']
PLAIN_LINES = [f'{{"uid":"a","ts":{T + 1}}}', '{"uid":"c","ts":', f'{{"uid":"c","ts":{T + 61}}}', "   ", '{"ts":1}']


def _write_files(root):
    os.makedirs(f"{root}/day1", exist_ok=True)
    with gzip.open(f"{root}/day1/a.jsonl.gz", "wb") as fh:
        fh.write("\r\n".join(GZ_LINES).encode())
    with open(f"{root}/day1/b.jsonl", "w") as fh:
        fh.write("\n".join(PLAIN_LINES))


def _by_start(df):
    return {r.s - T: r.users for r in df.select(F.unix_seconds("window_start").alias("s"), "users").collect()}


def test_backfill_writes_counts_reports_and_quarantine(spark, scratch):
    _write_files(f"{scratch}/in")
    counts = backfill(spark, f"{scratch}/in", f"{scratch}/out")
    assert _by_start(counts) == {0: 2, 60: 2}
    frames = backfill(spark, f"{scratch}/in", f"{scratch}/out2", measure="frames")
    assert _by_start(frames) == {0: 3, 60: 2}
    reports = spark.read.parquet(f"{scratch}/out/reports").orderBy("window_start").collect()
    assert reports[0].key == f"[Users@{T}/{T + 60}]" and reports[0].value.endswith('"users":2}')
    rejected = sorted(
        (r.file_path, r.line_no, r.reject_reason)
        for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()
    )
    assert rejected == [
        ("day1/a.jsonl.gz", 3, "blank"),
        ("day1/b.jsonl", 2, "malformed"),
        ("day1/b.jsonl", 4, "blank"),
        ("day1/b.jsonl", 5, "missing_uid"),
    ]


def test_backfill_fails_without_input(spark, scratch):
    with pytest.raises(FileNotFoundError):
        backfill(spark, f"{scratch}/missing", f"{scratch}/out")


def test_log_folder_batches_are_limited_by_bytes_not_files(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for i in range(5):
        with open(f"{scratch}/in/{i}.jsonl", "w") as fh:
            fh.write(f'{{"uid":"u{i}","ts":{T + i}}}')
    for limit, batches in ((1 << 20, 1), (1, 5)):
        run = J.run_log_folder(
            spark, f"{scratch}/in", f"{scratch}/job-{limit}", console=False, trigger={"availableNow": True},
            max_bytes_per_trigger=limit,
        )
        run.await_termination()
        assert len(os.listdir(run.quarantine)) == batches
        assert _by_start(J.latest_counts(J.read_changelog(spark, run), ["window_start", "window_end"])) == {0: 5}


def test_log_folder_stream_reads_each_file_once(spark, scratch):
    _write_files(f"{scratch}/in")
    now = {"availableNow": True}
    first = J.run_log_folder(spark, f"{scratch}/in", f"{scratch}/job", console=False, trigger=now)
    first.await_termination()
    again = J.run_log_folder(spark, f"{scratch}/in", f"{scratch}/job", console=False, trigger=now)
    again.await_termination()
    latest = J.latest_counts(J.read_changelog(spark, again), ["window_start", "window_end"])
    assert _by_start(latest) == {0: 2, 60: 2}
    with open(f"{scratch}/in/day1/c.jsonl", "w") as fh:
        fh.write(f'{{"uid":"z","ts":{T + 2}}}')
    third = J.run_log_folder(spark, f"{scratch}/in", f"{scratch}/job", console=False, trigger=now)
    third.await_termination()
    latest = J.latest_counts(J.read_changelog(spark, third), ["window_start", "window_end"])
    assert _by_start(latest) == {0: 3, 60: 2}
    rejected = sorted(
        (r.file_path, r.line_no, r.reject_reason) for r in spark.read.parquet(third.quarantine).collect()
    )
    assert ("day1/b.jsonl", 2, "malformed") in rejected and len(rejected) == 4


def test_load_files_numbers_each_file_and_writes_messages(spark, scratch):
    from window_uniques.plans.archive import load_files

    _write_files(f"{scratch}/in")
    sent = load_files(spark, f"{scratch}/in", "parquet", f"{scratch}/topic")
    landed = sorted((r.key, r.value) for r in spark.read.parquet(f"{scratch}/topic").collect())
    assert landed == sorted((r.key, r.value) for r in sent.collect())
    assert ("3", "") in landed and ("4", f'{{"uid":"a","ts":{T + 70}}}') in landed
    kept = load_files(spark, f"{scratch}/in", "parquet", f"{scratch}/topic2", drop_blank=True)
    by_file = sorted((r.file_path, int(r.key), r.value) for r in kept.collect())
    assert [k for f, k, _ in by_file if f.endswith("b.jsonl")] == [1, 2, 3, 4]
    with pytest.raises(FileNotFoundError):
        load_files(spark, f"{scratch}/none", "parquet", f"{scratch}/topic3")


def test_white_space_around_a_document_is_ignored(spark):
    from window_uniques.operators import frames as FR

    df = spark.createDataFrame([("\f {\"uid\":\"a\",\"ts\":1}\x0b",)], "value string")
    row = FR.decode_frames(df).first()
    assert (row.reject_reason, row.uid, row.ts) == (None, "a", 1)
