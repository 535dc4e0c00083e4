"""What the name list queries return, stated plainly in DuckDB's SQL. The tests compare the two."""

FILE_LINES = r"""
    SELECT file_id, CAST(generate_subscripts(lines, 1) AS INT) AS line_no, unnest(lines) AS line
    FROM (SELECT file_id, string_split_regex(body, '\r?\n') AS lines FROM name_gender_files WHERE http_status = 200)"""

LINES_BELOW_HEADER = f"SELECT * FROM ({FILE_LINES}) WHERE line_no > 1"

NON_EMPTY_LINES = f"{LINES_BELOW_HEADER} AND line <> ''"

MALFORMED_LINES = f"""
    SELECT file_id, line_no, url, line, CAST(len(string_split(line, ',')) AS INT) AS field_count
    FROM ({NON_EMPTY_LINES}) JOIN name_gender_files USING (file_id) WHERE field_count <> 2"""

VALID_LINES = f"""
    SELECT file_id, line_no, split_part(line, ',', 1) AS name, split_part(line, ',', 2) AS gender
    FROM ({NON_EMPTY_LINES}) WHERE len(string_split(line, ',')) = 2"""

_LOADABLE_FILES = f"""
    SELECT file_id, url, lag(file_id) OVER downloads AS previous_file_id,
           lead(file_id) OVER downloads IS NULL AS is_current
    FROM name_gender_files ANTI JOIN ({MALFORMED_LINES}) USING (file_id) WHERE http_status = 200 AND body IS NOT NULL
    WINDOW downloads AS (PARTITION BY url ORDER BY fetched_at, file_id)"""

LOADABLE_FIELDS = (
    f"SELECT * FROM ({VALID_LINES}) SEMI JOIN ({_LOADABLE_FILES}) USING (file_id)"
)

CURRENT_LINES = f"""
    SELECT url, line_no, name, gender FROM ({VALID_LINES}) JOIN ({_LOADABLE_FILES}) USING (file_id) WHERE is_current"""

GENDER_LOOKUP = f"""
    SELECT name, count(*) FILTER (gender = 'F') AS f_count, count(*) FILTER (gender = 'M') AS m_count,
           count(DISTINCT url) AS list_count, f_count / count(*) AS female_share
    FROM (SELECT url, lower(trim(name, ' ')) AS name, upper(trim(gender, ' ')) AS gender FROM ({CURRENT_LINES}))
    WHERE name <> '' AND gender IN ('F', 'M') GROUP BY name"""

LIST_CHANGES = f"""
    WITH lines AS ({VALID_LINES}), files AS (FROM ({_LOADABLE_FILES}) WHERE previous_file_id IS NOT NULL)
    SELECT f.file_id, name, gender, url, previous_file_id,
           count(*) FILTER (l.file_id = previous_file_id) AS old_count,
           count(*) FILTER (l.file_id = f.file_id) AS new_count
    FROM (SELECT *, unnest([file_id, previous_file_id]) AS compared FROM files) f
    JOIN lines l ON l.file_id = compared
    GROUP BY ALL HAVING old_count <> new_count"""
