"""Streaming jobs: revisions, lateness, append mode, restart and reset."""

from __future__ import annotations

import glob
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from window_uniques.sources.messages import read_messages
from window_uniques.streaming import jobs as J

T = 1542105600
AVAILABLE_NOW = {"availableNow": True}

# Made-up frames per batch: (uid, seconds after T).
X3 = [
    [("a", 0), ("a", 0), ("a", 30), ("b", 59), ("a", 60)],
    [("a", 0), ("c", 10), ("d", 600)],
    [("d", 660)],
    [("e", 20)],
]


def _write_batch(folder, index, frames, offset0):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"batch-{index:03d}.json")
    with open(path, "w") as fh:
        for i, (uid, dts) in enumerate(frames):
            msg = {
                "key": None,
                "value": json.dumps({"uid": uid, "ts": T + dts}),
                "topic": "log-frames",
                "partition": 0,
                "offset": offset0 + i,
                "timestamp": "2018-11-13T10:50:00.000Z",
                "timestamp_type": 1,
            }
            fh.write(json.dumps(msg) + "\n")
    os.utime(path, (1_600_000_000 + index, 1_600_000_000 + index))
    return offset0 + len(frames)


def _source(spark, folder):
    return read_messages(spark, "json", streaming=True, path=folder, maxFilesPerTrigger="1")


def _write_all(folder, batches=X3):
    offset = 0
    for i, b in enumerate(batches):
        offset = _write_batch(folder, i, b, offset)


def _revisions(spark, run):
    log = J.read_changelog(spark, run).select(
        "batch_id", (F.unix_seconds("window_start") - T).alias("s"), "users"
    )
    per_batch = {}
    for r in log.collect():
        per_batch.setdefault(r.batch_id, {})[r.s] = r.users
    return [per_batch[b] for b in sorted(per_batch) if per_batch[b]]


def _latest(spark, run):
    return {
        r.s: r.users
        for r in J.latest_counts(J.read_changelog(spark, run), ["window_start", "window_end"])
        .select((F.unix_seconds("window_start") - T).alias("s"), "users")
        .collect()
    }


def test_revisions_without_lateness(spark, scratch):
    _write_all(f"{scratch}/in")
    users = J.run_pipeline(
        _source(spark, f"{scratch}/in"), f"{scratch}/users", console=False, trigger=AVAILABLE_NOW, decode_once=False
    )
    users.await_termination()
    assert _revisions(spark, users) == [{0: 2, 60: 1}, {0: 3, 600: 1}, {660: 1}, {0: 4}]
    frames = J.run_pipeline(
        _source(spark, f"{scratch}/in"), f"{scratch}/frames", measure="frames", console=False,
        trigger=AVAILABLE_NOW, decode_once=False,
    )
    frames.await_termination()
    assert _revisions(spark, frames) == [{0: 3, 60: 1}, {0: 4, 600: 1}, {660: 1}, {0: 5}]


def test_lateness_drops_the_late_frame(spark, scratch):
    _write_all(f"{scratch}/in")
    run = J.run_pipeline(
        _source(spark, f"{scratch}/in"), f"{scratch}/late", lateness="2 minutes", console=False, trigger=AVAILABLE_NOW
    )
    run.await_termination()
    assert _latest(spark, run) == {0: 3, 60: 1, 600: 1, 660: 1}
    assert J.dropped_by_watermark(run) >= 1


def test_state_is_kept_without_counting_its_keys(spark, scratch):
    """Counting looks every key up once more; the session's own setting stays as it was."""
    before = spark.conf.get(J.COUNT_KEYS_KEY, None)
    _write_all(f"{scratch}/in")
    run = J.run_pipeline(
        _source(spark, f"{scratch}/in"), f"{scratch}/run", lateness="2 minutes", console=False, trigger=AVAILABLE_NOW
    )
    run.await_termination()
    operators = [op for p in run.queries[-1].recentProgress for op in json.loads(p.json)["stateOperators"]]
    assert sum(op["numRowsUpdated"] for op in operators) > 0
    assert {op["numRowsTotal"] for op in operators} == {0}
    assert spark.conf.get(J.COUNT_KEYS_KEY, None) == before


def test_append_mode_emits_closed_windows_once(spark, scratch):
    _write_all(f"{scratch}/in")
    run = J.run_pipeline(
        _source(spark, f"{scratch}/in"), f"{scratch}/append", lateness="2 minutes", console=False,
        trigger=AVAILABLE_NOW, output_mode="append",
    )
    run.await_termination()
    rows = J.read_changelog(spark, run).select((F.unix_seconds("window_start") - T).alias("s"), "users").collect()
    assert sorted((r.s, r.users) for r in rows) == [(0, 3), (60, 1)]


def test_restart_resumes_and_reset_replays(spark, scratch):
    folder = f"{scratch}/in"
    offset = 0
    for i, batch in enumerate(X3):
        offset = _write_batch(folder, i, batch, offset)
        run = J.run_pipeline(_source(spark, folder), f"{scratch}/job", console=False, trigger=AVAILABLE_NOW)
        run.await_termination()
    assert run.folder.endswith("run-0000")
    assert _latest(spark, run) == {0: 4, 60: 1, 600: 1, 660: 1}
    fresh = J.run_pipeline(_source(spark, folder), f"{scratch}/job", console=False, trigger=AVAILABLE_NOW, reset=True)
    fresh.await_termination()
    assert fresh.folder.endswith("run-0001")
    assert _latest(spark, fresh) == {0: 4, 60: 1, 600: 1, 660: 1}


def test_quarantine_and_reports_fan_out(spark, scratch, capsys):
    folder = f"{scratch}/in"
    _write_batch(folder, 0, [("a", 0), ("b", 1)], 0)
    with open(os.path.join(folder, "batch-001.json"), "w") as fh:
        # a made-up malformed message
        fh.write(json.dumps({"key": None, "value": '{"uid":', "topic": "log-frames", "partition": 0,
                             "offset": 9, "timestamp": "2018-11-13T10:50:00.000Z", "timestamp_type": 1}) + "\n")
    run = J.run_pipeline(_source(spark, folder), f"{scratch}/job", console=True, trigger=AVAILABLE_NOW)
    run.await_termination()
    printed = capsys.readouterr().out
    assert '"users":2}' in printed
    reports = J.read_reports(spark, run).collect()
    assert [r.key for r in reports] == [f"[Users@{T}/{T + 60}]"]
    assert reports[0].value in printed
    rejected = spark.read.parquet(run.quarantine).collect()
    assert [(r.offset, r.reject_reason) for r in rejected] == [(9, "malformed")]


def test_period_stream_per_month(spark, scratch):
    folder = f"{scratch}/in"
    _write_batch(folder, 0, [("a", 0), ("b", 86400 * 20), ("a", 86400 * 40)], 0)
    run = J.run_pipeline(_source(spark, folder), f"{scratch}/job", period="month", console=False, trigger=AVAILABLE_NOW)
    run.await_termination()
    got = {str(r.period_start): r.users for r in J.latest_counts(J.read_changelog(spark, run), ["period_start"]).collect()}
    assert got == {"2018-11-01": 1, "2018-12-01": 2}


def test_a_retried_batch_is_written_once(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert J.write_batch_once(df, f"{scratch}/log/batch_id=0") is True
    assert J.write_batch_once(df, f"{scratch}/log/batch_id=0") is False
    assert spark.read.parquet(f"{scratch}/log").count() == 2


def test_window_count_operator_accepts_streams(spark, scratch):
    from window_uniques.operators import counts as C
    from window_uniques.operators import frames as FR

    _write_all(f"{scratch}/in")
    valid = FR.valid_frames(_source(spark, f"{scratch}/in"))
    q = J.count_updates(
        C.distinct_users_per_window(valid, lateness="2 minutes"),
        f"{scratch}/changelog",
        f"{scratch}/checkpoint",
        trigger=AVAILABLE_NOW,
    )
    q.awaitTermination()
    latest = J.latest_counts(spark.read.parquet(f"{scratch}/changelog"), ["window_start", "window_end"])
    got = {r.s: r.users for r in latest.select((F.unix_seconds("window_start") - T).alias("s"), "users").collect()}
    assert got == {0: 3, 60: 1, 600: 1, 660: 1}


def test_report_reader_upserts_revisions(spark, scratch):
    from window_uniques.sources.tables import LEGACY_REPORTS

    folder = f"{scratch}/reports"
    os.makedirs(folder)
    rows = [
        ("[Users@120/180]", '{"Window":"w","users":11}', 0, "1970-01-01T00:03:00Z"),
        ("[Users@120/180]", '{"Window":"w","users":14}', 1, "1970-01-01T00:03:20Z"),
        ("[Users@60/120]", '{"Window":"From: Thu', 2, "1970-01-01T00:03:30Z"),  # made-up cut-off value
        ("[Users@120/180]", '{"Window":"w","users":14}', 1, "1970-01-01T00:03:20Z"),  # repeated row
    ]
    for i, (k, v, off, ts) in enumerate(rows):
        with open(f"{folder}/part-{i}.json", "w") as fh:
            fh.write(json.dumps({"key": k, "value": v, "topic": "users-count", "partition": 0,
                                 "offset": off, "timestamp": ts}) + "\n")
        os.utime(f"{folder}/part-{i}.json", (1_600_000_000 + i, 1_600_000_000 + i))
    stream = read_messages(spark, "json", streaming=True, path=folder, schema=LEGACY_REPORTS, maxFilesPerTrigger="1")
    run = J.run_report_reader(stream, f"{scratch}/job", trigger=AVAILABLE_NOW)
    run.await_termination()
    current = J.latest_rows(J.read_changelog(spark, run), ["window_start", "window_end"]).collect()
    assert [(r.users, r.label, r.revisions) for r in current] == [(14, "w", 2)]
    bad = spark.read.parquet(run.quarantine).collect()
    assert [(r.offset, r.defect) for r in bad] == [(2, "bad_value")]


def test_decoding_once_gives_the_same_final_counts(spark, scratch):
    _write_all(f"{scratch}/in")
    once = J.run_pipeline(_source(spark, f"{scratch}/in"), f"{scratch}/once", console=False, trigger=AVAILABLE_NOW)
    once.await_termination()
    assert os.path.isdir(f"{once.folder}/decoded")
    assert _latest(spark, once) == {0: 4, 60: 1, 600: 1, 660: 1}


def test_an_interrupted_batch_is_written_once(spark, scratch):
    rows = spark.range(2)
    path = f"{scratch}/log/batch_id=0"
    rows.write.parquet(path)
    os.remove(f"{path}/_SUCCESS")
    assert J.write_batch_once(rows, path)
    assert not J.write_batch_once(rows, path)
    assert spark.read.parquet(f"{scratch}/log").count() == 2


def test_a_compacted_changelog_gives_the_same_counts(spark, scratch):
    log = spark.createDataFrame([(1, 5, 0), (1, 7, 1), (2, 3, 0)], "w long, users long, batch_id long")
    J.compact_changelog(log, ["w"], f"{scratch}/short")
    short = spark.read.parquet(f"{scratch}/short")
    want = {(r.w, r.users, r.batch_id) for r in J.latest_counts(log, ["w"]).collect()}
    assert {(r.w, r.users, r.batch_id) for r in J.latest_counts(short, ["w"]).collect()} == want
    assert short.count() == 2


def _until(check, seconds=90):
    end = time.time() + seconds
    while not check() and time.time() < end:
        time.sleep(1)
    return check()


def test_a_log_folder_is_watched_while_files_arrive(spark, scratch):
    os.makedirs(f"{scratch}/logs")
    run = J.run_log_folder(spark, f"{scratch}/logs", f"{scratch}/run", console=False, topic_enabled=False)
    try:
        assert run.reports is None
        with open(f"{scratch}/logs/a.log", "w") as out:
            out.write(json.dumps({"uid": "a", "ts": T}) + "\n")
        assert _until(lambda: glob.glob(f"{run.changelog}/batch_id=*/*.parquet") and _latest(spark, run) == {0: 1})
    finally:
        run.stop()


def test_periods_take_late_periods(spark, scratch):
    _write_all(f"{scratch}/in")
    source = _source(spark, f"{scratch}/in")
    with pytest.raises(ValueError):
        J.run_pipeline(source, f"{scratch}/run", period="day", lateness="1 day")
    run = J.run_pipeline(source, f"{scratch}/run", period="day", late_periods=1, console=False, quarantine=False, trigger=AVAILABLE_NOW)
    run.await_termination()
    counts = J.latest_counts(J.read_changelog(spark, run), ["period_start"]).collect()
    assert run.quarantine is None and [r.users for r in counts] == [5]


def test_state_lies_in_as_many_partitions_as_cores_not_200(spark, scratch):
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, "200")
    try:
        spark.range(9).selectExpr("id % 3 AS n").write.parquet(f"{scratch}/in")
        counts = spark.readStream.schema("n LONG").parquet(f"{scratch}/in").groupBy("n").count()
        query = J.count_updates(counts, f"{scratch}/changelog", f"{scratch}/checkpoint", {"availableNow": True})
        query.awaitTermination()
        assert spark.conf.get(key) == "200"
    finally:
        spark.conf.set(key, usual)
    cores = max(J.LEAST_PARTITIONS, spark.sparkContext.defaultParallelism)
    assert {s.numShufflePartitions for p in query.recentProgress for s in p.stateOperators} == {cores}
    assert sorted(spark.read.parquet(f"{scratch}/changelog").select("n", "count").collect()) == [(0, 3), (1, 3), (2, 3)]
