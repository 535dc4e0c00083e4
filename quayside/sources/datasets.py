"""Schemas and reader for the warehouse's input tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SURVEY_SCHEMA = (
    "id BIGINT, created_at TIMESTAMP_NTZ, score INT, userid BIGINT, received_at TIMESTAMP_NTZ, "
    "feedback STRING"
)

SCHEMAS = {
    "user_session_channel": "userid BIGINT, sessionid STRING, channel STRING",
    "session_timestamp": "sessionid STRING, ts TIMESTAMP_NTZ",
    "nps_responses": SURVEY_SCHEMA,
    "nps_source": SURVEY_SCHEMA,
    "nps_summary_old": "summary_date DATE, nps DOUBLE",
    "nps_csv_files": "file_id BIGINT, object_key STRING, has_header BOOLEAN, body STRING",
    "forecast_locations": "location_id BIGINT, lat DOUBLE, lon DOUBLE, time_zone STRING",
    "forecast_responses": (
        "response_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
    ),
    "forecast_versions": (
        "location_id BIGINT, forecast_date DATE, day_temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE, "
        "created_date TIMESTAMP_NTZ"
    ),
    "name_gender_files": "file_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING",
    "sheet_tabs": "sheet_id STRING, tab STRING, tab_index INT, grid ARRAY<ARRAY<STRING>>",
    "sheet_loads": (
        "load_id BIGINT, sheet_id STRING, tab STRING, target_table STRING, header_line INT, "
        "remove_dollar_comma BOOLEAN, rate_to_float BOOLEAN"
    ),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
