"""What the survey queries return, stated plainly in DuckDB's SQL. The tests compare the two."""

from quayside.channels.sql import FIRST_LAST_CHANNELS, TOUCHES

SUMMARY_DATE_EXPR = "CAST(created_at AS DATE) AS summary_date"
VOTE_SUM_EXPR = (
    "CAST(sum(CASE WHEN score >= 9 THEN 1 WHEN score <= 6 THEN -1 END) AS BIGINT)"
)


def nps(rows: str = "true") -> str:
    """The score by counts, over the rows that meet a condition."""
    return f"""
        (count(*) FILTER (({rows}) AND score IN (9, 10)) - count(*) FILTER (({rows}) AND score < 7))
        / nullif(count(score) FILTER ({rows}), 0)"""


def build_summary_upsert_sql(stage: str) -> str:
    """The old summary table after an upsert of the query ``stage``."""
    return f"""
        WITH stage AS ({stage})
        SELECT * FROM nps_summary_old ANTI JOIN stage USING (summary_date)
        UNION ALL SELECT summary_date, nps FROM stage"""


RESPONSE_SCORES = "SELECT id AS response_id, created_at, score FROM nps_responses"

RESPONSE_DAYS = f"SELECT id, {SUMMARY_DATE_EXPR}, CAST(received_at AS DATE) AS received_date FROM nps_responses"

RESPONSE_CLASSES = """
    SELECT id, score,
           CASE WHEN score IN (9, 10) THEN 'promoter' WHEN score < 7 THEN 'detractor'
                WHEN score IN (7, 8) THEN 'passive' WHEN score > 10 THEN 'out_of_range' END AS bounded_class,
           CASE WHEN score >= 9 THEN 'promoter' WHEN score < 7 THEN 'detractor'
                WHEN score IN (7, 8) THEN 'passive' END AS open_class
    FROM nps_responses"""

SCORE_HISTOGRAM = "SELECT score, count(*) AS responses FROM nps_responses GROUP BY 1"

DAILY_ACTIVITY = f"""
    SELECT {SUMMARY_DATE_EXPR}, count(*) AS responses, min(created_at) AS first_at, max(created_at) AS last_at
    FROM nps_responses GROUP BY 1"""

DAILY_CLASS_COUNTS = f"""
    SELECT {SUMMARY_DATE_EXPR}, count(*) FILTER (score IN (9, 10)) AS promoters, count(*) FILTER (score < 7) AS detractors
    FROM nps_responses GROUP BY 1"""

DAILY_NON_NULL_COUNTS = f"""
    SELECT {SUMMARY_DATE_EXPR}, count(score) AS scored, count(userid) AS signed_in, count(feedback) AS commented
    FROM nps_responses GROUP BY 1"""

DAILY_VOTE_SUMS = f"SELECT {SUMMARY_DATE_EXPR}, {VOTE_SUM_EXPR} AS vote_sum FROM nps_responses GROUP BY 1"

DAILY_SCORED_SHARE = f"SELECT {SUMMARY_DATE_EXPR}, count(score) / count(*) AS scored_share FROM nps_responses GROUP BY 1"

DAILY_NPS_BY_COUNTS = f"SELECT {SUMMARY_DATE_EXPR}, count(*) AS responses, {nps()} AS nps FROM nps_responses GROUP BY 1"

DAILY_NPS_BY_SUM = f"SELECT {SUMMARY_DATE_EXPR}, {VOTE_SUM_EXPR} / count(*) AS nps FROM nps_responses GROUP BY 1"

UPSERTED_SUMMARY = build_summary_upsert_sql(DAILY_NPS_BY_COUNTS)

CHECKED_SUMMARY = build_summary_upsert_sql(
    f"{DAILY_NPS_BY_SUM} QUALIFY count(*) OVER () >= 12 AND sum(count(*)) OVER () >= 1000"
)

CHECK_REPORT = f"""
    WITH profiles(profile, min_responses) AS (VALUES ('standard', 150000::BIGINT), ('small', 1000)),
    counts AS (SELECT coalesce(sum(responses), 0)::BIGINT AS responses, count(*) AS days FROM ({DAILY_ACTIVITY}))
    SELECT profile, 1 AS check_no, 'input' AS phase, responses AS observed, min_responses AS minimum,
           if(responses >= min_responses, 'passed', 'failed') AS status
    FROM profiles, counts
    UNION ALL
    SELECT profile, 2, 'output', if(responses >= min_responses, days, NULL), 12,
           CASE WHEN responses < min_responses THEN 'skipped' WHEN days >= 12 THEN 'passed' ELSE 'failed' END
    FROM profiles, counts"""

COMBINED_RESPONSES = "SELECT *, false AS from_source FROM nps_responses UNION ALL SELECT *, true FROM nps_source"

RESPONSES_NOT_IN_SOURCE = "SELECT * FROM nps_responses ANTI JOIN nps_source USING (id)"

REPLICA = f"""
    SELECT * EXCLUDE (from_source) FROM ({COMBINED_RESPONSES})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY created_at DESC NULLS FIRST, from_source DESC, received_at DESC,
                                 score DESC NULLS LAST, userid DESC NULLS LAST, feedback DESC NULLS LAST)"""

REPLACED_DAYS = """
    WITH copy AS (SELECT CAST(received_at AS DATE) AS received_date, * FROM nps_responses),
    stage AS (SELECT CAST(received_at AS DATE) AS received_date, * FROM nps_source)
    SELECT * FROM copy ANTI JOIN stage USING (received_date) UNION ALL SELECT * FROM stage"""

REFRESHED_DAYS = f"""
    WITH before AS (
        SELECT id, created_at, score FROM nps_responses
        QUALIFY 1 = row_number() OVER (
            PARTITION BY id ORDER BY created_at DESC NULLS FIRST, received_at DESC, score DESC NULLS LAST)),
    after AS (SELECT id, created_at, score FROM ({REPLICA})),
    differences AS ((FROM before EXCEPT FROM after) UNION (FROM after EXCEPT FROM before))
    SELECT {SUMMARY_DATE_EXPR}, count(*) AS responses, {nps()} AS nps,
           summary_date IN (SELECT CAST(created_at AS DATE) FROM differences WHERE created_at IS NOT NULL) AS touched
    FROM after WHERE created_at IS NOT NULL GROUP BY 1"""

FORMULA_COMPARISON = f"""
    SELECT {SUMMARY_DATE_EXPR}, count(*) AS responses, count(score) AS scored,
           count(*) FILTER (score IN (9, 10)) AS promoters, count(*) FILTER (score < 7) AS detractors,
           count(*) FILTER (score < 0 OR score > 10) AS out_of_range, {VOTE_SUM_EXPR} AS vote_sum,
           {nps()} AS nps_by_counts, {VOTE_SUM_EXPR} / count(*) AS nps_by_sum
    FROM nps_responses GROUP BY 1"""

ROLLING_NPS = f"""
    WITH answers AS (SELECT CAST(created_at AS DATE) AS day, score FROM nps_responses),
    calendar AS (
        SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS summary_date
        FROM answers)
    SELECT summary_date, count(score) FILTER (day > summary_date - 7) AS scored_7,
           {nps("day > summary_date - 7")} AS nps_7, count(score) AS scored_28, {nps()} AS nps_28
    FROM calendar LEFT JOIN answers ON day BETWEEN summary_date - 27 AND summary_date GROUP BY 1"""

PERIOD_ROLLUP = f"""
    SELECT grain, CAST(date_trunc(grain, created_at) AS DATE) AS period_start, count(*) AS responses,
           count(DISTINCT userid) AS respondents, {nps()} AS nps
    FROM nps_responses, (VALUES ('week'), ('month'), ('quarter')) grains(grain)
    WHERE created_at IS NOT NULL GROUP BY 1, 2
    UNION ALL SELECT 'all', NULL, count(*), count(DISTINCT userid), {nps()} FROM nps_responses"""

LATE_RESTATEMENT = f"""
    SELECT {SUMMARY_DATE_EXPR}, count(*) FILTER (on_time) AS on_time_rows, count(*) FILTER (NOT on_time) AS late_rows,
           {nps("on_time")} AS nps_first, {nps()} AS nps_final, max(received_at) AS settled_at
    FROM (SELECT *, received_at < CAST(created_at AS DATE) + INTERVAL 33 HOUR AS on_time FROM nps_responses)
    WHERE created_at IS NOT NULL GROUP BY 1"""

CLASS_CHANGES = """
    WITH answers AS (
        SELECT DISTINCT userid, created_at, id, score,
               CASE WHEN score >= 9 THEN 'promoter' WHEN score >= 7 THEN 'passive' ELSE 'detractor' END AS to_class
        FROM nps_responses WHERE userid IS NOT NULL AND created_at IS NOT NULL AND score BETWEEN 0 AND 10)
    SELECT from_class, to_class, count(*) AS moves, count(DISTINCT userid) AS user_count,
           count(*) / sum(count(*)) OVER (PARTITION BY from_class) AS share
    FROM (SELECT *, lag(to_class) OVER (PARTITION BY userid ORDER BY created_at, id, score) AS from_class
          FROM answers)
    WHERE from_class IS NOT NULL GROUP BY 1, 2"""

NPS_BY_FIRST_LAST_CHANNEL = f"""
    SELECT first_channel, last_channel, count(DISTINCT userid) AS user_count, count(id) AS responses,
           {nps()} AS nps
    FROM ({FIRST_LAST_CHANNELS}) LEFT JOIN nps_responses USING (userid)
    WHERE userid IS NOT NULL GROUP BY 1, 2"""

NPS_BY_PRECEDING_CHANNEL = f"""
    WITH moments AS (SELECT userid, ts, arg_max(channel, touch_no) AS channel FROM ({TOUCHES}) GROUP BY 1, 2)
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start, channel, count(*) AS responses,
           {nps()} AS nps
    FROM nps_responses r ASOF LEFT JOIN moments m ON r.userid = m.userid AND r.created_at >= m.ts
    WHERE created_at IS NOT NULL GROUP BY 1, 2"""
