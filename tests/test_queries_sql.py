"""Batch jobs over the test tables compared with their reference SQL in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import sorted_rows
from window_uniques.plans import archive, archive_sql, legacy, period_store, topic, topic_sql
from window_uniques.streaming import topic_archive

PAIRS = [
    (topic.read_topic_messages, topic_sql.READ_TOPIC_MESSAGES),
    (topic.decode_frames, topic_sql.DECODE_FRAMES),
    (topic.valid_frames, topic_sql.VALID_FRAMES),
    (topic.quarantine_rejects, topic_sql.QUARANTINE_REJECTS),
    (topic.reject_reasons_per_day, topic_sql.REJECT_REASONS_PER_DAY),
    (topic.dedup_frames, topic_sql.DEDUP_FRAMES),
    (topic.tumble_frames, topic_sql.TUMBLE_FRAMES),
    (topic.rows_per_minute, topic_sql.ROWS_PER_MINUTE),
    (topic.frames_per_minute, topic_sql.FRAMES_PER_MINUTE),
    (topic.users_per_minute, topic_sql.USERS_PER_MINUTE),
    (topic.minute_measures, topic_sql.MINUTE_MEASURES),
    (topic.users_per_hour, topic_sql.USERS_PER_HOUR),
    (topic.users_per_day, topic_sql.USERS_PER_DAY),
    (topic.users_per_week, topic_sql.USERS_PER_WEEK),
    (topic.users_per_month, topic_sql.USERS_PER_MONTH),
    (topic.users_per_year, topic_sql.USERS_PER_YEAR),
    (topic.users_per_period_belgrade, topic_sql.USERS_PER_PERIOD_BELGRADE),
    (topic.users_all_periods, topic_sql.USERS_ALL_PERIODS),
    (topic.total_distinct_users, topic_sql.TOTAL_DISTINCT_USERS),
    (topic.peak_minute_per_day, topic_sql.PEAK_MINUTE_PER_DAY),
    (topic.top_uids_by_frames, topic_sql.TOP_UIDS_BY_FRAMES),
    (topic.new_users_per_day, topic_sql.NEW_USERS_PER_DAY),
    (topic.cumulative_users_per_day, topic_sql.CUMULATIVE_USERS_PER_DAY),
    (topic.quiet_minutes_per_day, topic_sql.QUIET_MINUTES_PER_DAY),
    (topic.arrival_delay_per_day, topic_sql.ARRIVAL_DELAY_PER_DAY),
    (topic.duplicate_frames_per_day, topic_sql.DUPLICATE_FRAMES_PER_DAY),
    (topic.export_repeats_per_partition, topic_sql.EXPORT_REPEATS_PER_PARTITION),
    (topic.late_frames_per_window, topic_sql.LATE_FRAMES_PER_WINDOW),
    (topic.users_per_minute_on_time, topic_sql.USERS_PER_MINUTE_ON_TIME),
    (topic.window_labels, topic_sql.WINDOW_LABELS),
    (topic.window_labels_short, topic_sql.WINDOW_LABELS_SHORT),
    (topic.render_reports, topic_sql.RENDER_REPORTS),
    (archive.drop_blank_lines, archive_sql.DROP_BLANK_LINES),
    (archive.frames_per_archive_file, archive_sql.FRAMES_PER_ARCHIVE_FILE),
    (archive.backfill_users_per_minute, archive_sql.BACKFILL_USERS_PER_MINUTE),
    (archive.backfill_frames_per_minute, archive_sql.BACKFILL_FRAMES_PER_MINUTE),
    (archive.backfill_users_per_period, archive_sql.BACKFILL_USERS_PER_PERIOD),
    (archive.users_per_day_all_sources, archive_sql.USERS_PER_DAY_ALL_SOURCES),
    (archive.load_log_files, archive_sql.LOAD_LOG_FILES),
    (archive.number_log_lines, archive_sql.NUMBER_LOG_LINES),
    (archive.delivery_report, archive_sql.DELIVERY_REPORT),
    (archive.load_summary, archive_sql.LOAD_SUMMARY),
    (archive.resend_missing_lines, archive_sql.RESEND_MISSING_LINES),
    (legacy.parse_legacy_reports, archive_sql.PARSE_LEGACY_REPORTS),
    (legacy.legacy_latest_counts, archive_sql.LEGACY_LATEST_COUNTS),
    (legacy.reconcile_legacy_counts, archive_sql.RECONCILE_LEGACY_COUNTS),
    (legacy.legacy_drift_per_day, archive_sql.LEGACY_DRIFT_PER_DAY),
    (topic.uid_variants, topic_sql.UID_VARIANTS),
    (topic.user_retention_by_week, topic_sql.USER_RETENTION_BY_WEEK),
    (archive.load_impact_per_day, archive_sql.LOAD_IMPACT_PER_DAY),
    (topic.users_last_24_hours, topic_sql.USERS_LAST_24_HOURS),
    (topic.lateness_needed, topic_sql.LATENESS_NEEDED),
    (topic.heavy_senders_per_day, topic_sql.HEAVY_SENDERS_PER_DAY),
    (period_store.stored_period_counts, topic_sql.STORED_PERIOD_COUNTS),
    (archive.archive_gaps_per_day, archive_sql.ARCHIVE_GAPS_PER_DAY),
    (topic_archive.archive_topic_by_day, topic_sql.ARCHIVE_TOPIC_BY_DAY),
]

TABLES = ("frame_messages", "log_lines", "loads", "legacy_reports")


def _folders(root):
    out = []
    for name in ("sf0.001", "odd"):
        folder = os.path.join(root, name)
        if os.path.exists(os.path.join(folder, "frame_messages.parquet")):
            out.append(folder)
    return out


@pytest.fixture(scope="module")
def duck_by_folder(data_root):
    cons = {}
    for folder in _folders(data_root):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, duck_by_folder, job, sql):
    assert duck_by_folder, "no test tables found"
    for folder, con in duck_by_folder.items():
        got = sorted_rows(job(spark, folder).collect())
        want = sorted_rows(con.execute(sql).fetchall())
        assert got == want, f"{job.__name__} differs on {folder}"


def test_quarantine_folder_holds_the_rejects(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    written = topic.write_quarantine(spark, folder, f"{scratch}/quarantine")
    assert sorted_rows(written.collect()) == sorted_rows(topic.quarantine_rejects(spark, folder).collect())
    with pytest.raises(Exception):
        topic.write_quarantine(spark, folder, f"{scratch}/quarantine")


def test_frames_table_feeds_the_counts(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from window_uniques.operators import counts as C

    folder = os.path.join(data_root, "sf0.001")
    table = topic.write_frames_table(spark, folder, f"{scratch}/frames")
    valid = table.filter(F.col("reject_reason").isNull())
    assert sorted_rows(C.distinct_users_per_window(valid).collect()) == sorted_rows(
        topic.users_per_minute(spark, folder).collect()
    )
    rejects = table.filter(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "reject_reason"
    )
    assert sorted_rows(rejects.collect()) == sorted_rows(topic.quarantine_rejects(spark, folder).collect())
    one_day = table.filter(F.col("day") == F.lit("2024-10-01").cast("date"))
    assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().executedPlan().toString()
