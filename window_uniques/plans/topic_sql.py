"""Reference SQL (DuckDB dialect) for the topic jobs, used by the tests.

Each constant states what one job in ``window_uniques.plans.topic``
returns, over views named after the input tables.  ``DECODED_MESSAGES``
restates the frame rules with DuckDB's JSON functions; DuckDB accepts a
repeated key, so the reference checks the top-level keys for repeats.
"""

DECODED_MESSAGES = r"""
SELECT topic, partition, "offset", key, value, timestamp,
       CASE WHEN reject_reason IS NULL THEN uid END AS uid,
       CASE WHEN reject_reason IS NULL THEN CAST(floor(ts_num) AS BIGINT) END AS ts,
       reject_reason
FROM (
  SELECT *, CASE
      WHEN value IS NULL OR regexp_full_match(value, '\s*') THEN 'blank'
      WHEN doc IS NULL OR len(json_keys(doc)) <> len(list_distinct(json_keys(doc))) THEN 'malformed'
      WHEN json_type(doc) <> 'OBJECT' OR json_type(doc, '$.uid') IS NULL THEN 'missing_uid'
      WHEN json_type(doc, '$.ts') IS NULL THEN 'missing_ts'
      WHEN json_type(doc, '$.uid') IN ('NULL', 'OBJECT', 'ARRAY') THEN 'bad_uid'
      WHEN json_type(doc, '$.ts') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR ts_num IS NULL OR ts_num < 0 OR ts_num >= 253402300800 THEN 'bad_ts'
    END AS reject_reason
  FROM (
    SELECT *, json_extract_string(doc, '$.uid') AS uid,
           TRY_CAST(json_extract_string(doc, '$.ts') AS DECIMAL(38, 18)) AS ts_num
    FROM (
      SELECT DISTINCT ON (topic, partition, "offset") *,
             CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
      FROM frame_messages
    )
  )
)
"""

_D = f"WITH d AS ({DECODED_MESSAGES}), v AS (SELECT * FROM d WHERE reject_reason IS NULL) "


def _win(size: int) -> str:
    return (
        f"make_timestamp((ts // {size}) * {size} * 1000000) AS window_start, "
        f"make_timestamp(((ts // {size}) * {size} + {size}) * 1000000) AS window_end"
    )


READ_TOPIC_MESSAGES = """
SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset", timestamp
FROM frame_messages
"""

DECODE_FRAMES = _D + 'SELECT topic, partition, "offset", uid, ts, reject_reason FROM d'

VALID_FRAMES = _D + 'SELECT topic, partition, "offset", uid, ts, make_timestamp(ts * 1000000) AS event_time FROM v'

QUARANTINE_REJECTS = _D + """
SELECT topic, partition, "offset", key, value, timestamp, reject_reason
FROM d WHERE reject_reason IS NOT NULL
"""

REJECT_REASONS_PER_DAY = _D + """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS arrival_date, reject_reason, count(*) AS messages
FROM d WHERE reject_reason IS NOT NULL GROUP BY 1, 2
"""

DEDUP_FRAMES = _D + """
SELECT uid, ts, arg_min(topic, (timestamp, partition, "offset")) AS topic,
       arg_min(partition, (timestamp, partition, "offset")) AS partition,
       arg_min("offset", (timestamp, partition, "offset")) AS "offset"
FROM v GROUP BY uid, ts
"""

TUMBLE_FRAMES = _D + f'SELECT topic, partition, "offset", uid, ts, {_win(60)} FROM v'

ROWS_PER_MINUTE = _D + f"SELECT {_win(60)}, count(*) AS rows FROM v GROUP BY ALL"

FRAMES_PER_MINUTE = _D + f"SELECT {_win(60)}, count(DISTINCT (uid, ts)) AS users FROM v GROUP BY ALL"

USERS_PER_MINUTE = _D + f"SELECT {_win(60)}, count(DISTINCT uid) AS users FROM v GROUP BY ALL"

MINUTE_MEASURES = _D + f"""
SELECT {_win(60)}, count(*) AS rows, count(DISTINCT (uid, ts)) AS frames, count(DISTINCT uid) AS users
FROM v GROUP BY ALL
"""

USERS_PER_HOUR = _D + f"SELECT {_win(3600)}, count(DISTINCT uid) AS users FROM v GROUP BY ALL"

_DAY = "CAST(make_timestamp(ts * 1000000) AS DATE)"


def _period(part: str) -> str:
    return f"CAST(date_trunc('{part}', {_DAY}) AS DATE)"


USERS_PER_DAY = _D + f"SELECT {_DAY} AS period_start, count(DISTINCT uid) AS users FROM v GROUP BY 1"
USERS_PER_WEEK = _D + f"SELECT {_period('week')} AS period_start, count(DISTINCT uid) AS users FROM v GROUP BY 1"
USERS_PER_MONTH = _D + f"SELECT {_period('month')} AS period_start, count(DISTINCT uid) AS users FROM v GROUP BY 1"
USERS_PER_YEAR = _D + f"SELECT {_period('year')} AS period_start, count(DISTINCT uid) AS users FROM v GROUP BY 1"

_LOCAL = "CAST(timezone('Europe/Belgrade', to_timestamp(ts)) AS DATE)"

USERS_PER_PERIOD_BELGRADE = _D + " UNION ALL ".join(
    f"SELECT '{p}' AS period, CAST(date_trunc('{p}', {_LOCAL}) AS DATE) AS period_start, "
    f"count(DISTINCT uid) AS users FROM v GROUP BY 1, 2"
    for p in ("day", "week", "month", "year")
)

USERS_ALL_PERIODS = _D + " UNION ALL ".join(
    [
        "SELECT 'minute' AS period, make_timestamp((ts // 60) * 60 * 1000000) AS period_start, "
        "count(DISTINCT uid) AS users FROM v GROUP BY 1, 2"
    ]
    + [
        f"SELECT '{p}', CAST(date_trunc('{p}', {_DAY}) AS TIMESTAMP), count(DISTINCT uid) FROM v GROUP BY 1, 2"
        for p in ("day", "week", "month", "year")
    ]
)

TOTAL_DISTINCT_USERS = _D + """
SELECT count(*) AS messages, count(DISTINCT (uid, ts)) AS frames, count(DISTINCT uid) AS users FROM v
"""

_UPM = _D + f", upm AS (SELECT {_win(60)}, count(DISTINCT uid) AS users FROM v GROUP BY ALL) "

PEAK_MINUTE_PER_DAY = _UPM + """
SELECT CAST(window_start AS DATE) AS day,
       arg_max(window_start, (users, -epoch(window_start))) AS window_start,
       max(users) AS users
FROM upm GROUP BY 1
"""

TOP_UIDS_BY_FRAMES = _D + """
SELECT CAST(row_number() OVER (ORDER BY frames DESC, uid) AS INTEGER) AS rank, uid, frames, minutes
FROM (SELECT uid, count(DISTINCT ts) AS frames, count(DISTINCT ts // 60) AS minutes FROM v GROUP BY uid)
ORDER BY frames DESC, uid LIMIT 20
"""

NEW_USERS_PER_DAY = _D + """
SELECT CAST(make_timestamp(first_ts * 1000000) AS DATE) AS day, count(*) AS new_users
FROM (SELECT uid, min(ts) AS first_ts FROM v GROUP BY uid) GROUP BY 1
"""

CUMULATIVE_USERS_PER_DAY = _D + f"""
, days AS (SELECT DISTINCT {_DAY} AS day FROM v),
first AS (SELECT uid, min({_DAY}) AS day FROM v GROUP BY uid)
SELECT days.day, (SELECT count(*) FROM first WHERE first.day <= days.day) AS users_to_date FROM days
"""

USER_RETENTION_BY_WEEK = _D + f"""
, seen AS (SELECT DISTINCT uid, CAST(date_trunc('week', {_DAY}) AS DATE) AS week FROM v),
cohorts AS (SELECT uid, min(week) AS cohort_week FROM seen GROUP BY uid),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY 1)
SELECT cohort_week, week, any_value(cohort_users) AS cohort_users, count(*) AS active_users
FROM seen JOIN cohorts USING (uid) JOIN sizes USING (cohort_week) GROUP BY 1, 2
"""

QUIET_MINUTES_PER_DAY = _UPM + """
, act AS (SELECT CAST(window_start AS DATE) AS day, count(*) AS active_minutes FROM upm GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM act)
SELECT cal.day, coalesce(active_minutes, 0) AS active_minutes, 1440 - coalesce(active_minutes, 0) AS quiet_minutes
FROM cal LEFT JOIN act USING (day)
"""

ARRIVAL_DELAY_PER_DAY = _D + f"""
SELECT {_DAY} AS day, count(*) AS messages,
       count(*) FILTER (WHERE delay > 120) AS over_2min,
       count(*) FILTER (WHERE delay > 86400) AS over_1day,
       max(delay) AS max_delay_seconds
FROM (SELECT *, epoch_us(timestamp) / 1e6 - ts AS delay FROM v) GROUP BY 1
"""

ARCHIVE_TOPIC_BY_DAY = _D + f"""
SELECT {_DAY} AS day, count(*) AS lines, count(DISTINCT uid) AS users, min(ts) AS first_ts, max(ts) AS last_ts
FROM v GROUP BY 1
"""

DUPLICATE_FRAMES_PER_DAY = _D + f"""
SELECT {_DAY} AS day, count(*) AS messages, count(DISTINCT (uid, ts)) AS frames,
       count(*) - count(DISTINCT (uid, ts)) AS repeats
FROM v GROUP BY 1
"""

EXPORT_REPEATS_PER_PARTITION = """
SELECT topic, partition, count(*) AS rows, count(DISTINCT "offset") AS messages,
       count(*) - count(DISTINCT "offset") AS repeated_rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS offset_gaps
FROM frame_messages GROUP BY 1, 2
"""

LATE_FRAMES_PER_WINDOW = _D + f"""
SELECT {_win(60)}, count(*) AS late_messages, count(DISTINCT uid) AS late_users
FROM v WHERE epoch_us(timestamp) > ((ts // 60) * 60 + 60 + 120) * 1000000 GROUP BY ALL
"""

USERS_PER_MINUTE_ON_TIME = _D + f"""
SELECT {_win(60)}, count(DISTINCT uid) AS users
FROM v WHERE epoch_us(timestamp) <= ((ts // 60) * 60 + 60 + 120) * 1000000 GROUP BY ALL
"""

_BOUND = "strftime(make_timestamp({s} * 1000000), '%A,%B %-d,%Y %H:%M:%S')"


def _label(millis: bool) -> str:
    def one(s: str) -> str:
        text = _BOUND.format(s=s)
        if millis:
            text = f"{text} || ':' || CAST(({s} % 86400) * 1000 AS VARCHAR)"
        return text

    start = "epoch(window_start)::BIGINT"
    end = "epoch(window_end)::BIGINT"
    return f"'From: ' || {one(start)} || ', To: ' || {one(end)}"


WINDOW_LABELS = _UPM + f"SELECT window_start, window_end, users, {_label(True)} AS label FROM upm"

WINDOW_LABELS_SHORT = _UPM + f"SELECT window_start, window_end, users, {_label(False)} AS label FROM upm"

RENDER_REPORTS = _UPM + f"""
SELECT window_start,
       '[Users@' || epoch(window_start)::BIGINT || '/' || epoch(window_end)::BIGINT || ']' AS key,
       '{{"Window":"' || {_label(True)} || '","users":' || users || '}}' AS value
FROM upm
"""

STREAM_REJECT_COUNTS = _D + "SELECT reject_reason, count(*) AS messages FROM d WHERE reject_reason IS NOT NULL GROUP BY 1"

FAN_OUT_REPORTS = f"SELECT key, value FROM ({RENDER_REPORTS})"

CONSOLE_REPORTS = f"SELECT value FROM ({RENDER_REPORTS})"

WRITE_MESSAGES_ROUNDTRIP = f"SELECT key, value FROM ({READ_TOPIC_MESSAGES})"

UID_VARIANTS = _D + r"""
, per AS (SELECT lower(regexp_replace(uid, '^\s+|\s+$', '', 'g')) AS canonical, uid, count(DISTINCT ts) AS frames
          FROM v GROUP BY 1, 2)
SELECT canonical, uid, frames FROM per
WHERE canonical IN (SELECT canonical FROM per GROUP BY 1 HAVING count(*) > 1)
"""

USERS_LAST_24_HOURS = _D + """
SELECT make_timestamp(minute * 60000000) AS as_of, count(DISTINCT uid) AS users
FROM (SELECT uid, unnest(range(slot + 1, slot + 1441)) AS minute FROM (SELECT DISTINCT uid, ts // 60 AS slot FROM v))
GROUP BY minute
"""

STORED_PERIOD_COUNTS = _D + ", f AS (SELECT uid, ts, min(CAST(timestamp AS DATE)) AS arrived FROM v GROUP BY ALL) " + " UNION ALL ".join(
    f"""
SELECT '{p}' AS period, period_start, count(*) AS users, max(arrived) AS last_changed
FROM (SELECT CAST(date_trunc('{p}', {_DAY}) AS TIMESTAMP) AS period_start, uid, min(arrived) AS arrived FROM f GROUP BY 1, 2)
GROUP BY 2
"""
    for p in ("day", "week", "month", "year")
)

#: Exact counts; the job's estimates equal them while a day has fewer users than its summary tracks.
HEAVY_SENDERS_PER_DAY = _D + f"""
, n AS (SELECT {_DAY} AS day, uid, count(*) AS frames FROM v GROUP BY 1, 2)
SELECT day, uid, frames FROM n QUALIFY frames * 10000 > 95 * sum(frames) OVER (PARTITION BY day)
"""

LATENESS_NEEDED = _D + """
, b AS (SELECT key IS NOT NULL AS loaded, max(ts) OVER (ORDER BY timestamp) - ts AS behind FROM v),
c AS (SELECT loaded, behind, count(*) OVER (PARTITION BY loaded ORDER BY behind) AS upto, count(*) OVER (PARTITION BY loaded) AS total FROM b)
SELECT loaded, permille, min(behind) AS lateness_seconds, min(upto) AS kept
FROM c, (SELECT unnest([900, 990, 999, 1000]) AS permille) WHERE upto * 1000 >= permille * total GROUP BY 1, 2
"""

#: Publications of the streaming job that settles every minute by itself; arrivals count in whole milliseconds.
SETTLED_MINUTES = _D + """
, a AS (SELECT ts // 60 AS minute, uid, epoch_us(timestamp) // 1000 AS arrived FROM v),
g AS (SELECT *, coalesce(arrived - lag(arrived) OVER (PARTITION BY minute ORDER BY arrived) >= 3600000, true) AS opens FROM a),
r AS (SELECT *, count_if(opens) OVER (PARTITION BY minute ORDER BY arrived) AS run,
             arrived = min(arrived) OVER (PARTITION BY minute, uid)
             AND row_number() OVER (PARTITION BY minute, uid ORDER BY arrived) = 1 AS new_user FROM g),
s AS (SELECT minute, run, max(arrived) + 3600000 AS settled, count_if(new_user) AS gained FROM r GROUP BY 1, 2),
t AS (SELECT *, sum(gained) OVER (PARTITION BY minute ORDER BY run) AS users FROM s)
SELECT make_timestamp(minute * 60000000) AS window_start, make_timestamp(settled * 1000) AS settled_at, CAST(users AS BIGINT) AS users
FROM t WHERE gained > 0 AND settled <= (SELECT max(epoch_us(timestamp) // 1000) FROM d)
"""
