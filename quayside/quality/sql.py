"""What the audits return, stated plainly in DuckDB's SQL. The tests compare the two."""

_PROFILED_COLUMNS = {
    "nps_responses": "id created_at score userid received_at feedback",
    "user_session_channel": "userid sessionid channel",
    "session_timestamp": "sessionid ts",
    "forecast_versions": "location_id forecast_date day_temp min_temp max_temp created_date",
}

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count
    FROM {table}"""
    for table, columns in _PROFILED_COLUMNS.items()
    for column in columns.split()
)

DAILY_VOLUME_CHECK = """
    WITH days AS (
        SELECT 'nps_responses' AS feed, CAST(created_at AS DATE) AS day FROM nps_responses
        UNION ALL SELECT 'session_timestamp', CAST(ts AS DATE) FROM session_timestamp),
    calendar AS (
        SELECT feed, min(day) AS first_day,
               CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS feed_date
        FROM days GROUP BY feed)
    SELECT c.feed, feed_date, count(*) FILTER (day = feed_date) AS row_count,
           if(feed_date - first_day >= 7, count(*) FILTER (day < feed_date) / 7, NULL) AS baseline,
           coalesce(row_count >= baseline / 2, true) AS passed
    FROM calendar c LEFT JOIN days d ON c.feed = d.feed AND day BETWEEN feed_date - 7 AND feed_date
    GROUP BY c.feed, feed_date, first_day"""

REPLICA_FINDINGS = """
    SELECT id,
           CASE WHEN count(c.id) = 0 THEN 'missing'
                WHEN count(s.id) = 0 AND max(c.received_at) >= (SELECT min(received_at) FROM nps_source)
                    THEN 'deleted'
                WHEN count(s.id) > 0 AND NOT bool_or(s IS NOT DISTINCT FROM c) THEN 'changed'
                WHEN count(c.id) > 1 THEN 'repeated' END AS finding,
           count(c.id) AS copy_rows
    FROM nps_source s FULL JOIN nps_responses c USING (id) GROUP BY 1 HAVING finding IS NOT NULL"""

INVALID_SESSION_KEYS = """
    SELECT sessionid, count(*) FILTER (NOT is_time) AS channel_rows, count(*) FILTER (is_time) AS time_rows,
           count(DISTINCT userid) AS user_count, count(DISTINCT channel) AS channel_count,
           count(DISTINCT ts) AS time_count
    FROM (SELECT *, false AS is_time FROM user_session_channel
          UNION ALL BY NAME SELECT *, true AS is_time FROM session_timestamp)
    WHERE sessionid IS NOT NULL GROUP BY 1 HAVING channel_rows <> 1 OR time_rows <> 1 OR time_count <> 1"""

COVERAGE_GAPS = """
    WITH calendar AS (
        SELECT CAST(unnest(generate_series(min(forecast_date), max(forecast_date), INTERVAL 1 DAY)) AS DATE) AS day
        FROM forecast_versions),
    uncovered AS (
        SELECT location_id, day FROM forecast_locations, calendar
        EXCEPT SELECT location_id, forecast_date FROM forecast_versions WHERE day_temp IS NOT NULL)
    SELECT location_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INT) AS missing_days
    FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY location_id ORDER BY day) AS INT) AS run
          FROM uncovered)
    GROUP BY location_id, run"""
