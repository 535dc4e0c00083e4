"""What the published summaries hold, stated plainly in DuckDB's SQL. The tests compare the two."""

VOLUME_SUMMARIES = """
    SELECT * FROM (
        SELECT 'monthly_responses' AS summary, strftime(created_at, '%Y-%m') AS summary_key, count(*) AS metric
        FROM nps_responses WHERE (SELECT count(*) FROM nps_responses) >= 1000 GROUP BY 2
        UNION ALL SELECT 'channel_rows', channel, count(*)
        FROM user_session_channel WHERE (SELECT count(*) FROM user_session_channel) >= 1000 GROUP BY 2
        UNION ALL SELECT 'daily_sessions', strftime(ts, '%Y-%m-%d'), count(DISTINCT sessionid)
        FROM session_timestamp WHERE (SELECT count(*) FROM session_timestamp) >= 1000 GROUP BY 2)
    WHERE summary_key IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY summary) >= if(summary = 'channel_rows', 1, 12)"""

REFRESHED_SURVEY = "SELECT * FROM nps_source"

USER_ACTIVITY = """
    SELECT userid, count(*) AS session_rows, count(DISTINCT channel) AS channels
    FROM user_session_channel GROUP BY userid"""
