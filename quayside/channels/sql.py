"""What the channel queries return, stated plainly in DuckDB's SQL. The tests compare the two."""

SESSIONS_WITH_TIMES = """
    SELECT DISTINCT userid, s.sessionid, channel, ts
    FROM (SELECT DISTINCT * FROM user_session_channel) s LEFT JOIN session_timestamp t ON s.sessionid = t.sessionid"""

TOUCHES = """
    SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month_start,
           row_number() OVER (PARTITION BY userid ORDER BY ts, sessionid, channel) AS touch_no,
           count(*) OVER (PARTITION BY userid) AS user_touches
    FROM (SELECT DISTINCT userid, sessionid, channel, ts
          FROM (SELECT DISTINCT * FROM user_session_channel) JOIN session_timestamp USING (sessionid)
          WHERE userid IS NOT NULL AND channel IS NOT NULL AND ts IS NOT NULL)"""

DISTINCT_SESSIONS = "SELECT DISTINCT * FROM user_session_channel"

SESSION_FACTS = f"""
    SELECT userid, row_number() OVER history AS touch_no, sessionid, channel, ts,
           first_value(channel) OVER history AS first_channel, last_value(channel) OVER history AS last_channel
    FROM ({SESSIONS_WITH_TIMES})
    WINDOW history AS (PARTITION BY userid ORDER BY ts NULLS LAST, sessionid NULLS LAST, channel NULLS LAST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

FIRST_LAST_CHANNELS = (
    f"SELECT DISTINCT userid, first_channel, last_channel FROM ({SESSION_FACTS})"
)

_SESSIONS_JOIN_SUMMARY = f"user_session_channel s JOIN ({FIRST_LAST_CHANNELS}) u ON s.userid IS NOT DISTINCT FROM u.userid"
SESSIONS_WITH_FIRST_CHANNEL = f"SELECT s.*, first_channel FROM {_SESSIONS_JOIN_SUMMARY}"
SESSIONS_WITH_LAST_CHANNEL = f"SELECT s.*, last_channel FROM {_SESSIONS_JOIN_SUMMARY}"

FIRST_LAST_TOUCHES = f"""
    SELECT userid, arg_min(channel, touch_no) AS first_channel, min(ts) AS first_ts,
           arg_max(channel, touch_no) AS last_channel, max(ts) AS last_ts
    FROM ({TOUCHES}) GROUP BY userid"""

VISITS = f"""
    WITH marked AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY userid ORDER BY touch_no) + INTERVAL 30 MINUTE AS opens
        FROM ({TOUCHES}))
    SELECT userid, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS touch_count,
           arg_min(channel, touch_no) AS first_channel, arg_max(channel, touch_no) AS last_channel
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY touch_no) AS visit FROM marked)
    GROUP BY userid, visit"""

MONTHLY_USERS = f"""
    SELECT month_start, channel, count(DISTINCT sessionid) AS session_count,
           count(DISTINCT userid) AS active_users, count(*) FILTER (touch_no = 1) AS new_users
    FROM ({TOUCHES}) GROUP BY GROUPING SETS ((month_start, channel), (month_start))"""

COHORT_RETENTION = f"""
    WITH touches AS ({TOUCHES}),
    cohorts AS (
        SELECT userid, month_start AS cohort_month, channel AS first_channel,
               count(*) OVER (PARTITION BY month_start, channel) AS cohort_users
        FROM touches WHERE touch_no = 1)
    SELECT cohort_month, first_channel, CAST(date_diff('month', cohort_month, month_start) AS INT) AS months_since,
           cohort_users, count(DISTINCT userid) AS active_users,
           count(DISTINCT userid) / cohort_users AS retention
    FROM touches JOIN cohorts USING (userid) GROUP BY 1, 2, 3, 4"""

TRANSITIONS = f"""
    SELECT from_channel, channel AS to_channel, count(*) AS moves,
           count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share,
           avg(epoch_us(ts) - epoch_us(from_ts)) / 1e6 AS mean_gap_seconds
    FROM (SELECT *, lag(channel) OVER history AS from_channel, lag(ts) OVER history AS from_ts
          FROM ({TOUCHES}) WINDOW history AS (PARTITION BY userid ORDER BY touch_no))
    WHERE touch_no > 1 GROUP BY 1, 2"""

ATTRIBUTION_CREDIT = f"""
    SELECT channel, count(*) FILTER (touch_no = 1) AS first_credit,
           count(*) FILTER (touch_no = user_touches) AS last_credit, sum(1 / user_touches) AS linear_credit
    FROM ({TOUCHES}) GROUP BY channel"""

COST_PER_NEW_USER = rf"""
    WITH lines AS (
        SELECT list_transform(cells, lambda cell: regexp_replace(coalesce(cell, ''), '[$,]', '', 'g')) AS cells
        FROM (SELECT unnest(grid) AS cells FROM sheet_tabs WHERE tab = 'spend')),
    entries AS (
        SELECT CAST(date_trunc('month', try_cast(cells[1] AS DATE)) AS DATE) AS month_start, cells[2] AS channel,
               try_cast(trim(cells[4]) AS DOUBLE) AS cost, NULL AS userid
        FROM lines
        WHERE regexp_full_match(cells[1], '\d\d\d\d-\d\d-\d\d') AND try_cast(cells[1] AS DATE) IS NOT NULL
          AND regexp_full_match(cells[4], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        UNION ALL SELECT month_start, channel, 0, userid FROM ({TOUCHES}) WHERE touch_no = 1)
    SELECT month_start, channel, sum(cost) AS spend, count(userid) AS new_users,
           sum(cost) / nullif(count(userid), 0) AS cost_per_new_user
    FROM entries GROUP BY 1, 2"""

LINKED_GROUPS = """
    WITH RECURSIVE members AS (
        SELECT DISTINCT userid, min(userid) OVER (PARTITION BY sessionid) AS smallest
        FROM user_session_channel WHERE sessionid IS NOT NULL),
    links(one, other) AS (FROM members UNION SELECT smallest, userid FROM members),
    reached(userid, peer) AS (
        SELECT DISTINCT userid, userid FROM user_session_channel WHERE userid IS NOT NULL
        UNION SELECT other, peer FROM reached JOIN links ON userid = one WHERE peer < other)
    SELECT userid, min(peer) AS group_id, count(*) OVER (PARTITION BY min(peer)) AS group_size
    FROM reached GROUP BY userid"""

GROUP_CHANNELS = f"""
    SELECT group_id, first(channel ORDER BY ts, sessionid, channel) AS first_channel,
           last(channel ORDER BY ts, sessionid, channel) AS last_channel
    FROM ({SESSIONS_WITH_TIMES}) JOIN ({LINKED_GROUPS}) USING (userid) GROUP BY group_id"""
