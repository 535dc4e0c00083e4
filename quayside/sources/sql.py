"""What the file checks and round trips return, stated plainly in DuckDB's SQL. The tests compare the two."""

ALL_RESPONSES = "SELECT * FROM nps_responses"
ALL_FORECAST_VERSIONS = "SELECT * FROM forecast_versions"
ALL_SESSIONS = "SELECT * FROM user_session_channel"
RESPONSES_BY_LAYOUT = (
    "SELECT * FROM (VALUES ('plain'), ('header')) layouts(layout), nps_responses"
)

_QUOTED = '"(?:[^"]|"")*"'
_FIELD = f'(?:{_QUOTED}|[^",][^,]*|)'


def _invalid_field_condition(position: int, pattern: str, data_type: str) -> str:
    field = f"fields[{position}]"
    return f"NOT regexp_full_match({field}, '{pattern}') OR {field} <> '' AND try_cast({field} AS {data_type}) IS NULL"


_INTEGER = r"[+-]?\d+"
_TIME = r"\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

CSV_RECORDS = rf"""
    WITH files AS (
        SELECT *, list_filter(
            list_transform(regexp_extract_all(body, '(?:{_QUOTED})?[^,\n]*(?:,(?:{_QUOTED})?[^,\n]*)*\n?'),
                           lambda record: regexp_replace(record, '\r?\n$', '')),
            lambda record: record <> '') AS records
        FROM nps_csv_files),
    records AS (
        SELECT *, list_transform(
            regexp_extract_all(',' || record, ',({_FIELD})', 1),
            lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS fields
        FROM (SELECT file_id, object_key, has_header, CAST(generate_subscripts(records, 1) AS INT) AS record_no,
                     unnest(records) AS record
              FROM files))
    SELECT *, has_header AND record_no = 1 AS is_header,
           CASE WHEN NOT regexp_full_match(record, '{_FIELD}(?:,{_FIELD})*') THEN 'quoting'
                WHEN is_header THEN NULL
                WHEN len(fields) <> 6 THEN 'field_count'
                WHEN {_invalid_field_condition(1, _INTEGER, "BIGINT")} THEN 'id'
                WHEN {_invalid_field_condition(2, _TIME, "TIMESTAMP")} THEN 'created_at'
                WHEN {_invalid_field_condition(3, _INTEGER, "INT")} THEN 'score'
                WHEN {_invalid_field_condition(4, _INTEGER, "BIGINT")} THEN 'userid'
                WHEN {_invalid_field_condition(5, _TIME, "TIMESTAMP")} THEN 'received_at' END AS reason
    FROM records"""

CSV_ERRORS = f"""
    SELECT file_id, object_key, min(record_no) AS record_no, arg_min(reason, record_no) AS reason
    FROM ({CSV_RECORDS}) WHERE reason IS NOT NULL GROUP BY 1, 2"""
