"""What the forecast queries return, stated plainly in DuckDB's SQL. The tests compare the two."""

_JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

REPLIES = f"""
    SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                   WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                   WHEN daily IS NULL THEN 'no_daily'
                   WHEN len(daily) < 2 THEN 'no_days'
                   WHEN len(daily) - 1 > len(list_filter(daily[2:], lambda day:
                            json_type(day, '$.dt') IN ('BIGINT', 'UBIGINT')
                            AND try_cast(day ->> '$.dt' AS BIGINT) BETWEEN -62135596800 AND 253402300799
                            AND json_type(day, '$.temp.day') IN {_JSON_NUMERIC_TYPES}
                            AND json_type(day, '$.temp.min') IN {_JSON_NUMERIC_TYPES}
                            AND json_type(day, '$.temp.max') IN {_JSON_NUMERIC_TYPES})) THEN 'bad_day'
                   ELSE 'ok' END AS verdict
    FROM (SELECT *, CASE WHEN json_type(document, '$.daily') = 'ARRAY'
                         THEN json_extract(document, '$.daily[*]') END AS daily
          FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM forecast_responses))"""

UPCOMING_DAYS = f"""
    SELECT response_id, location_id, fetched_at, CAST(day_index AS INT) AS day_index,
           CAST(day ->> '$.dt' AS BIGINT) AS dt, CAST(make_timestamp(dt * 1000000) AS DATE) AS forecast_date,
           CAST(day ->> '$.temp.day' AS DOUBLE) AS day_temp, CAST(day ->> '$.temp.min' AS DOUBLE) AS min_temp,
           CAST(day ->> '$.temp.max' AS DOUBLE) AS max_temp
    FROM (SELECT *, unnest(daily[2:]) AS day, generate_subscripts(daily[2:], 1) AS day_index
          FROM ({REPLIES}) WHERE verdict = 'ok')"""

FORECAST_COLUMNS = "location_id, forecast_date, day_temp, min_temp, max_temp"
_ORDER_BY_TEMPS_DESC = (
    "day_temp DESC NULLS LAST, min_temp DESC NULLS LAST, max_temp DESC NULLS LAST"
)

PARSED_REPLIES = f"""
    SELECT response_id, CAST(len(daily) AS INT) AS day_count,
           CASE WHEN json_type(daily[1], '$.dt') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(daily[1] ->> '$.dt' AS BIGINT) END AS current_dt,
           CASE WHEN json_type(daily[1], '$.temp.day') IN {_JSON_NUMERIC_TYPES}
                THEN CAST(daily[1] ->> '$.temp.day' AS DOUBLE) END AS current_temp
    FROM ({REPLIES}) WHERE daily IS NOT NULL"""

REPLY_HORIZONS = f"""
    SELECT response_id, CAST(count(dt) AS INT) AS coming_days, min(dt) AS earliest_dt, max(dt) AS latest_dt
    FROM ({REPLIES}) LEFT JOIN ({UPCOMING_DAYS}) USING (response_id)
    WHERE verdict IN ('ok', 'no_days') GROUP BY 1"""

FORECAST_DAYS = (
    f"SELECT response_id, day_index, {FORECAST_COLUMNS} FROM ({UPCOMING_DAYS})"
)

DATES_IN_SEOUL = f"""
    SELECT response_id, day_index, dt, CAST(timezone('Asia/Seoul', to_timestamp(dt)) AS DATE) AS forecast_date
    FROM ({UPCOMING_DAYS})"""

REPLY_VERDICTS = f"""
    SELECT response_id, location_id, verdict, CAST(if(verdict = 'ok', len(daily) - 1, 0) AS INT) AS forecast_rows
    FROM ({REPLIES})"""

REFRESHED_FORECASTS = f"""
    SELECT {FORECAST_COLUMNS} FROM ({UPCOMING_DAYS})
    WHERE response_id IN (
        SELECT response_id FROM ({REPLIES}) WHERE verdict IN ('ok', 'no_days')
        QUALIFY 1 = row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC))"""

MERGED_HISTORY = f"""
    SELECT * EXCLUDE (incoming)
    FROM (SELECT *, false AS incoming FROM forecast_versions
          UNION ALL SELECT {FORECAST_COLUMNS}, fetched_at, true FROM ({UPCOMING_DAYS}))
    QUALIFY 1 = row_number() OVER (PARTITION BY location_id, forecast_date
                                   ORDER BY created_date DESC NULLS FIRST, incoming DESC, {_ORDER_BY_TEMPS_DESC})"""

APPENDED_HISTORY = f"FROM forecast_versions UNION ALL SELECT {FORECAST_COLUMNS}, TIMESTAMP '2024-07-01' FROM ({UPCOMING_DAYS})"

LOCAL_DATES = f"""
    SELECT response_id, day_index, location_id,
           coalesce(name, 'UTC') AS zone_used,
           forecast_date AS utc_date, CAST(timezone(zone_used, to_timestamp(dt)) AS DATE) AS local_date, day_temp
    FROM ({UPCOMING_DAYS}) LEFT JOIN forecast_locations USING (location_id)
    LEFT JOIN pg_timezone_names() ON name = time_zone"""

RANKED_VERSIONS = f"""
    SELECT *, row_number() OVER (PARTITION BY location_id, forecast_date
                                 ORDER BY created_date DESC NULLS FIRST, {_ORDER_BY_TEMPS_DESC}) AS recency
    FROM forecast_versions"""

NEWEST_VERSIONS = (
    f"SELECT * EXCLUDE (recency) FROM ({RANKED_VERSIONS}) WHERE recency = 1"
)

_DEDUPLICATED_VERSIONS = f"""
    SELECT * FROM forecast_versions WHERE forecast_date IS NOT NULL AND created_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY location_id, forecast_date, created_date ORDER BY {_ORDER_BY_TEMPS_DESC})"""

REVISION_HISTORY = f"""
    WITH changes AS (
        SELECT *, [day_temp, min_temp, max_temp] AS temperatures FROM ({_DEDUPLICATED_VERSIONS})
        QUALIFY temperatures IS DISTINCT FROM
                lag(temperatures) OVER (PARTITION BY location_id, forecast_date ORDER BY created_date))
    SELECT location_id, forecast_date, created_date AS valid_from, lag(created_date) OVER newest AS valid_to,
           CAST(row_number() OVER newest AS INT) AS recency, day_temp, min_temp, max_temp
    FROM changes WINDOW newest AS (PARTITION BY location_id, forecast_date ORDER BY created_date DESC)"""

FORECASTS_AS_OF = f"""
    SELECT * FROM ({_DEDUPLICATED_VERSIONS}) WHERE created_date <= TIMESTAMP '2024-06-01'
    QUALIFY created_date = max(created_date) OVER (PARTITION BY location_id, forecast_date)"""

_SUPERSEDED_FORECASTS = f"""
    SELECT location_id, CAST(forecast_date - CAST(created_date AS DATE) AS INT) AS lead_days, day_temp AS x,
           first_value(day_temp) OVER newest AS y
    FROM ({_DEDUPLICATED_VERSIONS}) WHERE isfinite(day_temp)
    WINDOW newest AS (PARTITION BY location_id, forecast_date ORDER BY created_date DESC)
    QUALIFY row_number() OVER newest > 1"""

DRIFT_BY_LEAD = f"""
    SELECT location_id, lead_days, count(*) AS version_count, avg(abs(x - y)) AS mean_abs_drift,
           sqrt(avg((x - y) ^ 2)) AS rms_drift, max(abs(x - y)) AS max_abs_drift
    FROM ({_SUPERSEDED_FORECASTS}) GROUP BY 1, 2"""

CORRECTIONS = f"""
    WITH examples AS (FROM ({_SUPERSEDED_FORECASTS}) WHERE lead_days BETWEEN 1 AND 7),
    lines AS (
        SELECT lead_days, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
        FROM examples GROUP BY 1 HAVING count(DISTINCT x) >= 3)
    SELECT lead_days, count(*) AS examples, intercept, slope, sqrt(avg((x - y) ^ 2)) AS rmse_before,
           sqrt(avg((intercept + slope * x - y) ^ 2)) AS rmse_after
    FROM examples JOIN lines USING (lead_days) GROUP BY lead_days, intercept, slope"""

CORRECTED_FORECASTS = f"""
    SELECT newest.*, coalesce(intercept + slope * day_temp, day_temp) AS corrected_temp
    FROM (SELECT {FORECAST_COLUMNS}, fetched_at AS created_date,
                 CAST(forecast_date - CAST(fetched_at AS DATE) AS INT) AS lead_days
          FROM ({UPCOMING_DAYS})
          QUALIFY 1 = row_number() OVER (PARTITION BY location_id, forecast_date
                                         ORDER BY fetched_at DESC, {_ORDER_BY_TEMPS_DESC})) newest
    LEFT JOIN ({CORRECTIONS}) USING (lead_days)"""
