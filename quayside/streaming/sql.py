"""DuckDB reference queries for the streaming jobs' final tables. The tests compare the jobs' output against them."""

from quayside.channels.sql import SESSIONS_WITH_TIMES
from quayside.forecasts.sql import UPCOMING_DAYS, FORECAST_COLUMNS
from quayside.nps.sql import nps

HOURLY_NPS = f"""
    SELECT date_trunc('hour', created_at) AS hour_start, count(*) FILTER (NOT late) AS on_time_rows,
           count(*) FILTER (late) AS late_rows, {nps("NOT late")} AS nps
    FROM (SELECT DISTINCT id, created_at, score, received_at, received_at > created_at + INTERVAL 24 HOUR AS late
          FROM nps_responses WHERE created_at IS NOT NULL)
    GROUP BY 1"""

LATEST_FORECASTS = f"""
    SELECT {FORECAST_COLUMNS}, fetched_at AS created_date, response_id FROM ({UPCOMING_DAYS})
    QUALIFY 1 = row_number() OVER (PARTITION BY location_id, forecast_date
                                   ORDER BY fetched_at DESC, response_id DESC, day_index DESC)"""

MATCHED_SESSIONS = f"{SESSIONS_WITH_TIMES} WHERE ts IS NOT NULL"
