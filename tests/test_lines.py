"""Scanning log files, numbering lines and loader messages."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from window_uniques.functions.json_frames import is_blank
from window_uniques.operators import frames as FR
from window_uniques.operators import sequence as SQ
from window_uniques.plans.archive import load_messages
from window_uniques.session import reliable_checkpoint
from window_uniques.sources.lines import read_lines


def _write(path, data: bytes, gz=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open(path, "wb") if gz else open(path, "wb")) as fh:
        fh.write(data)


def test_plain_and_gzip_keep_blank_lines(spark, scratch):
    _write(f"{scratch}/a/one.txt", b"a\n\nb\n")
    _write(f"{scratch}/b/two.jsonl.gz", b"a\n\nb\n", gz=True)
    _write(f"{scratch}/c/crlf.txt", "x\r\n  \r\nyä\r".encode("utf-8"))
    got = sorted((r.file_path, r.value) for r in read_lines(spark, scratch).collect())
    assert got == sorted([
        ("a/one.txt", "a"), ("a/one.txt", ""), ("a/one.txt", "b"),
        ("b/two.jsonl.gz", "a"), ("b/two.jsonl.gz", ""), ("b/two.jsonl.gz", "b"),
        ("c/crlf.txt", "x"), ("c/crlf.txt", "  "), ("c/crlf.txt", "yä"),
    ])


def test_missing_or_empty_input_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, f"{scratch}/nothing-here")
    _write(f"{scratch}/empty/zero.txt", b"")
    with pytest.raises(ValueError):
        read_lines(spark, f"{scratch}/empty")


@pytest.mark.parametrize("then", ["20000", "47000", "1000000"])
def test_other_splits_in_the_second_scan_fail_loudly(spark, scratch, then):
    _write(f"{scratch}/big/numbers.txt", "\n".join(str(i) for i in range(1, 50001)).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    numbered = lambda: read_lines(spark, f"{scratch}/big").withColumn("_rid", F.monotonically_increasing_id())
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")
        bases = reliable_checkpoint(SQ.split_bases(numbered()))
        assert SQ.placed_in_splits(numbered(), bases).where("value <> line_no").isEmpty()
        spark.conf.set("spark.sql.files.maxPartitionBytes", then)
        with pytest.raises(Exception, match="other splits"):
            SQ.placed_in_splits(numbered(), bases).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_line_numbers_do_not_depend_on_splits(spark, scratch):
    _write(f"{scratch}/big/numbers.txt", "\n".join(str(i) for i in range(1, 50001)).encode())
    _write(f"{scratch}/big/more.txt", "\n".join(f"m{i}" for i in range(1, 1001)).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")
        lines = read_lines(spark, f"{scratch}/big")
        assert lines.rdd.getNumPartitions() >= 10
        numbered = SQ.with_line_numbers(lines)
        rows = numbered.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    nums = {r.value: r.line_no for r in rows if r.file_path == "numbers.txt"}
    assert len(nums) == 50000 and all(int(v) == n for v, n in nums.items())
    more = {r.value: r.line_no for r in rows if r.file_path == "more.txt"}
    assert all(int(v[1:]) == n for v, n in more.items())


def test_global_numbering_in_path_order(spark):
    rows = [("b/x", 1, "b1"), ("a/y", 2, "a2"), ("a/y", 1, "a1"), ("b/x", 2, ""), ("a/z", 1, "z1")]
    df = spark.createDataFrame(rows, "file_path string, line_no long, value string").repartition(3)
    got = sorted((int(r.key), r.value) for r in SQ.number_lines(df).collect())
    assert got == [(1, "a1"), (2, "a2"), (3, "z1"), (4, "b1"), (5, "")]


def test_running_offsets_match_brute_force(spark):
    sizes = [(f"k{i:04d}", (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(sizes, "k string, n long").repartition(7)
    got = {r.k: r.offset for r in SQ.running_offsets(df, "k", "n").collect()}
    total = 0
    for k, n in sorted(sizes):
        assert got[k] == total
        total += n


def test_drop_blank_renumbers_without_gaps(spark):
    values = ["a", "", " ", "b", "\t", "c", "d", "", "e"]
    rows = [("f1", i + 1, v) for i, v in enumerate(values)] + [("f2", 1, ""), ("f2", 2, "z")]
    df = spark.createDataFrame(rows, "file_path string, line_no long, value string")
    keep_all = sorted((r.file_path, int(r.key), r.value) for r in load_messages(df).collect())
    assert keep_all == sorted((f, n, v) for f, n, v in rows)
    sq_chunk = SQ.positions_within(
        df.withColumn("_keep", ~is_blank(F.col("value"))), "file_path", "line_no", "_keep", "pos", chunk=2
    ).filter("_keep")
    got = sorted((r.file_path, r.pos, r.value) for r in sq_chunk.collect())
    assert got == [("f1", 1, "a"), ("f1", 2, "b"), ("f1", 3, "c"), ("f1", 4, "d"), ("f1", 5, "e"), ("f2", 1, "z")]
    dropped = sorted((r.file_path, int(r.key), r.value) for r in load_messages(df, drop_blank=True).collect())
    assert dropped == [(f, p, v) for f, p, v in got]


def test_drop_blank_lines_keeps_repeats(spark):
    rows = [("f", 1, "x"), ("f", 2, "x"), ("f", 3, " \r"), ("f", 4, None), ("f", 5, " ")]
    df = spark.createDataFrame(rows, "file_path string, line_no long, value string")
    got = sorted(r.line_no for r in FR.drop_blank_lines(df).collect())
    assert got == [1, 2, 5]


def test_raw_files_numbered_across_files_in_path_order(spark, scratch):
    files = {
        "b/2.txt": [f"b2-{i}" for i in range(1, 3001)],
        "a/9.jsonl.gz": [f"a9-{i}" for i in range(1, 401)],
        "a/10.txt": ["", "a10-2", "", "a10-4"],
        "b/1.txt": [f"b1-{i}" for i in range(1, 2001)],
    }
    for rel, lines in files.items():
        _write(f"{scratch}/in/{rel}", "\n".join(lines).encode(), gz=rel.endswith(".gz"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        keyed = SQ.number_lines(SQ.with_line_numbers(read_lines(spark, f"{scratch}/in"))).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    brute = [v for rel in sorted(files, key=lambda p: p.encode()) for v in files[rel]]
    assert sorted((int(r.key), r.value) for r in keyed) == list(enumerate(brute, start=1))


def test_file_names_survive_spaces_and_nested_copies_of_the_root(spark, tmp_path):
    root = tmp_path / "log files"
    nested = root / "x" / str(root).lstrip("/")
    nested.mkdir(parents=True)
    names = ["y.log", "a b+c%20ü.log"]
    for folder in (root, nested):
        for name in names:
            (folder / name).write_text("1\n2\n3\n")
    rows = SQ.with_line_numbers(read_lines(spark, str(root))).collect()
    inner = str(nested.relative_to(root))
    assert {r.file_path for r in rows} == {*names, *(f"{inner}/{name}" for name in names)}
    assert all(str(r.line_no) == r.value for r in rows)


def test_numbering_does_not_shuffle_lines(spark, tmp_path):
    (tmp_path / "y.log").write_text("1\n2\n")
    plan = SQ.with_line_numbers(read_lines(spark, str(tmp_path)))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
