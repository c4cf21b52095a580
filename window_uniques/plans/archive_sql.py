"""Reference SQL (DuckDB dialect) for the archive, loader and legacy-report jobs."""

from window_uniques.plans.topic_sql import DECODED_MESSAGES, FRAMES_PER_MINUTE

# Archived lines with a trailing \r removed, decoded like topic messages.
DECODED_LINES = (
    DECODED_MESSAGES.replace(
        'SELECT DISTINCT ON (topic, partition, "offset") *,',
        "SELECT *,",
    )
    .replace("FROM frame_messages", "FROM lines")
    .replace('SELECT topic, partition, "offset", key, value, timestamp,', "SELECT file_path, line_no, value,")
)

_L = (
    "WITH lines AS (SELECT file_path, line_no, regexp_replace(value, '\\r$', '') AS value FROM log_lines), "
    f"d AS ({DECODED_LINES}), v AS (SELECT * FROM d WHERE reject_reason IS NULL) "
)

_W = (
    "make_timestamp((ts // 60) * 60 * 1000000) AS window_start, "
    "make_timestamp(((ts // 60) * 60 + 60) * 1000000) AS window_end"
)
_DAY = "CAST(make_timestamp(ts * 1000000) AS DATE)"

DROP_BLANK_LINES = r"""
SELECT file_path, line_no, value FROM log_lines
WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[ \t\n\r\f\x0B]*')
"""

FRAMES_PER_ARCHIVE_FILE = _L + """
SELECT file_path, count(*) AS lines,
       count(*) FILTER (WHERE reject_reason = 'blank') AS blank,
       count(*) FILTER (WHERE reject_reason IS NOT NULL AND reject_reason <> 'blank') AS rejected,
       count(*) FILTER (WHERE reject_reason IS NULL) AS valid,
       count(DISTINCT uid) FILTER (WHERE reject_reason IS NULL) AS users,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM d GROUP BY file_path
"""

BACKFILL_USERS_PER_MINUTE = _L + f"SELECT {_W}, count(DISTINCT uid) AS users FROM v GROUP BY ALL"

BACKFILL_FRAMES_PER_MINUTE = _L + f"SELECT {_W}, count(DISTINCT (uid, ts)) AS users FROM v GROUP BY ALL"

BACKFILL_USERS_PER_PERIOD = _L + " UNION ALL ".join(
    f"SELECT '{p}' AS period, CAST(date_trunc('{p}', {_DAY}) AS DATE) AS period_start, "
    f"count(DISTINCT uid) AS users FROM v GROUP BY 1, 2"
    for p in ("day", "week", "month", "year")
)

USERS_PER_DAY_ALL_SOURCES = (
    _L
    + f", t AS ({DECODED_MESSAGES}) "
    + f"""
SELECT {_DAY} AS period_start, count(DISTINCT uid) AS users FROM (
  SELECT uid, ts FROM v UNION ALL SELECT uid, ts FROM t WHERE reject_reason IS NULL
) GROUP BY 1
"""
)

LOAD_LOG_FILES = """
SELECT file_path, CAST(line_no AS VARCHAR) AS key, regexp_replace(value, '\\r$', '') AS value FROM log_lines
"""

NUMBER_LOG_LINES = """
SELECT CAST(row_number() OVER (ORDER BY file_path, line_no) AS VARCHAR) AS key,
       regexp_replace(value, '\\r$', '') AS value
FROM log_lines
"""

_RUNS = """
WITH lines AS (SELECT file_path, line_no, regexp_replace(value, '\\r$', '') AS value FROM log_lines),
sent AS (SELECT l.load_id, l.topic, CAST(x.line_no AS VARCHAR) AS key, x.value
         FROM loads l JOIN lines x USING (file_path)),
msgs AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM frame_messages WHERE key IS NOT NULL),
landed AS (SELECT l.load_id, m.key, m.value, m.partition, m."offset", m.timestamp
           FROM msgs m JOIN loads l ON m.topic = l.topic AND m.timestamp BETWEEN l.started_at AND l.finished_at),
copies AS (SELECT load_id, key, value, count(*) AS copies,
                  arg_min(partition, (timestamp, partition, "offset")) AS partition,
                  arg_min("offset", (timestamp, partition, "offset")) AS "offset"
           FROM landed GROUP BY ALL),
report AS (SELECT s.load_id, s.key, s.value,
                  CASE WHEN coalesce(c.copies, 0) = 0 THEN 'missing'
                       WHEN c.copies = 1 THEN 'delivered' ELSE 'duplicated' END AS status,
                  coalesce(c.copies, 0) AS copies, c.partition, c."offset", s.topic
           FROM sent s LEFT JOIN copies c USING (load_id, key, value))
"""

DELIVERY_REPORT = _RUNS + 'SELECT load_id, key, value, status, copies, partition, "offset" FROM report'

LOAD_SUMMARY = _RUNS + """
SELECT l.load_id, l.file_path,
       coalesce(r.lines, 0) AS lines, coalesce(r.delivered, 0) AS delivered,
       coalesce(r.duplicated, 0) AS duplicated, coalesce(r.missing, 0) AS missing,
       coalesce(x.landed, 0) AS landed
FROM loads l
LEFT JOIN (SELECT load_id, count(*) AS lines,
                  count(*) FILTER (WHERE status = 'delivered') AS delivered,
                  count(*) FILTER (WHERE status = 'duplicated') AS duplicated,
                  count(*) FILTER (WHERE status = 'missing') AS missing
           FROM report GROUP BY load_id) r USING (load_id)
LEFT JOIN (SELECT load_id, count(*) AS landed FROM landed GROUP BY load_id) x USING (load_id)
"""

RESEND_MISSING_LINES = _RUNS + "SELECT load_id, topic, key, value FROM report WHERE status = 'missing'"

PARSED_LEGACY = r"""
SELECT partition, "offset", timestamp,
       CASE WHEN s IS NULL OR e IS NULL THEN 'bad_key'
            WHEN doc IS NULL OR json_type(doc) <> 'OBJECT'
                 OR coalesce(json_type(doc, '$.Window'), '') <> 'VARCHAR'
                 OR coalesce(json_type(doc, '$.users'), '') NOT IN ('UBIGINT', 'BIGINT') THEN 'bad_value'
       END AS defect,
       s, e, doc
FROM (
  SELECT *, TRY_CAST(regexp_extract(key, '^\[Users@([0-9]+)/([0-9]+)\]$', 1) AS BIGINT) AS s,
            TRY_CAST(regexp_extract(key, '^\[Users@([0-9]+)/([0-9]+)\]$', 2) AS BIGINT) AS e,
            CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
  FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM legacy_reports)
)
"""

PARSE_LEGACY_REPORTS = f"""
SELECT partition, "offset", timestamp, defect,
       CASE WHEN defect IS NULL THEN make_timestamp(s * 1000000) END AS window_start,
       CASE WHEN defect IS NULL THEN make_timestamp(e * 1000000) END AS window_end,
       CASE WHEN defect IS NULL THEN CAST(json_extract_string(doc, '$.users') AS BIGINT) END AS users,
       CASE WHEN defect IS NULL THEN json_extract_string(doc, '$.Window') END AS label
FROM ({PARSED_LEGACY})
"""

LEGACY_LATEST_COUNTS = f"""
SELECT window_start, window_end,
       arg_max(users, (timestamp, "offset")) AS users,
       arg_max(label, (timestamp, "offset")) AS label,
       count(*) AS revisions
FROM ({PARSE_LEGACY_REPORTS}) WHERE defect IS NULL GROUP BY 1, 2
"""

RECONCILE_LEGACY_COUNTS = f"""
WITH lg AS ({LEGACY_LATEST_COUNTS}),
fp AS ({FRAMES_PER_MINUTE})
SELECT lg.window_start, lg.window_end, lg.users AS legacy_users,
       coalesce(fp.users, 0) AS recount_users, lg.users = coalesce(fp.users, 0) AS agrees
FROM lg LEFT JOIN fp USING (window_start, window_end)
"""

READ_LOG_LINES = "SELECT file_path, regexp_replace(value, '\\r$', '') AS value FROM log_lines"

LEGACY_DRIFT_PER_DAY = f"""
SELECT CAST(window_start AS DATE) AS day, count(*) AS windows, count(*) FILTER (WHERE agrees) AS agreeing,
       max(abs(legacy_users - recount_users)) AS max_abs_diff, sum(abs(legacy_users - recount_users)) AS total_abs_diff
FROM ({RECONCILE_LEGACY_COUNTS}) GROUP BY 1
"""

LOAD_IMPACT_PER_DAY = f"""
WITH frames AS (SELECT *, CAST(make_timestamp(ts * 1000000) AS DATE) AS day
                FROM ({DECODED_MESSAGES}) WHERE reject_reason IS NULL),
runs AS (SELECT DISTINCT load_id, topic, started_at, finished_at FROM loads)
SELECT load_id, day,
       count(DISTINCT uid) FILTER (WHERE timestamp < started_at) AS users_before,
       count(DISTINCT uid) AS users_after
FROM runs JOIN frames USING (topic)
WHERE timestamp < started_at OR (key IS NOT NULL AND timestamp <= finished_at)
GROUP BY 1, 2 HAVING users_after > users_before
"""

ARCHIVE_GAPS_PER_DAY = (
    _L
    + f", t AS (SELECT DISTINCT uid, {_DAY} AS day FROM ({DECODED_MESSAGES}) WHERE reject_reason IS NULL), "
    + f"""f AS (SELECT DISTINCT file_path, uid, {_DAY} AS day FROM v)
SELECT file_path, f.day, count(*) AS users, count(*) FILTER (WHERE t.uid IS NULL) AS missing_users
FROM f LEFT JOIN t ON t.uid = f.uid AND t.day = f.day GROUP BY 1, 2
"""
)
