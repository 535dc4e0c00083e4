"""What the sheet queries return, stated plainly in DuckDB's SQL. The tests compare the two."""

_DECIMAL_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"

GRID_ROWS = """
    SELECT sheet_id, tab, CAST(row_no AS INT) AS row_no,
           list_transform(range(width), lambda i: coalesce(raw[i + 1], '')) AS cells
    FROM (SELECT sheet_id, tab, generate_subscripts(grid, 1) AS row_no, unnest(grid) AS raw,
                 coalesce(list_max(list_transform(grid, lambda cells: len(cells))), 0) AS width
          FROM sheet_tabs)"""

LOADED_TABS = """
    SELECT l.* REPLACE (t.tab AS tab, coalesce(header_line, 1) AS header_line)
    FROM sheet_loads l JOIN sheet_tabs t ON l.sheet_id = t.sheet_id AND t.tab = coalesce(l.tab, t.tab)
    QUALIFY 1 = row_number() OVER (PARTITION BY load_id ORDER BY tab_index, t.tab)"""


def _rows_below_header_sql(header_line: str) -> str:
    return f"""
        WITH grid_rows AS ({GRID_ROWS})
        SELECT l.*, r.row_no, r.cells, h.cells AS header
        FROM ({LOADED_TABS}) l JOIN grid_rows h USING (sheet_id, tab) JOIN grid_rows r USING (sheet_id, tab)
        WHERE h.row_no = {header_line} AND r.row_no > h.row_no"""


def _cells(rows: str) -> str:
    return f"""
        SELECT load_id, row_no, CAST(generate_subscripts(cells, 1) AS INT) AS col_no, unnest(header) AS header,
               unnest(cells) AS cell
        FROM ({rows})"""


_DATA_ROWS = f"FROM ({_rows_below_header_sql('header_line')}) WHERE cells <> header"

CELLS_BELOW_HEADER = _cells(_rows_below_header_sql("header_line"))

DATA_CELLS = _cells(_DATA_ROWS)

CELLS_WITHOUT_CURRENCY = (
    f"SELECT *, regexp_replace(cell, '[$,]', '', 'g') AS stripped FROM ({DATA_CELLS})"
)

CELLS_AS_FRACTIONS = f"""
    SELECT * EXCLUDE (stripped),
           CASE WHEN ends_with(stripped, '%') AND regexp_full_match(trim(stripped, '%'), {_DECIMAL_PATTERN})
                THEN CAST(trim(stripped, '% ') AS DOUBLE) / 100 END AS fraction
    FROM ({CELLS_WITHOUT_CURRENCY})"""

EXPORTED_CELLS = f"""
    WITH cells AS (
        SELECT *, if(remove_dollar_comma, stripped, cell) AS cleaned,
               coalesce(rate_to_float, false) AND ends_with(cleaned, '%') AS converted
        FROM ({CELLS_WITHOUT_CURRENCY}) JOIN sheet_loads USING (load_id))
    SELECT load_id, row_no, col_no, header, if(converted, NULL, cleaned) AS cell_text,
           if(converted, try_cast(trim(cleaned, '% ') AS DOUBLE) / 100, NULL) AS cell_number
    FROM cells
    QUALIFY bool_and(NOT converted OR regexp_full_match(trim(cleaned, '%'), {_DECIMAL_PATTERN})) OVER (PARTITION BY load_id)"""

INTEGER_TABLE = rf"""
    SELECT load_id, row_no, try_cast(texts[1] AS INT) AS col1, try_cast(texts[2] AS INT) AS col2,
           try_cast(texts[3] AS INT) AS col3, try_cast(texts[4] AS INT) AS col4
    FROM (SELECT *, list_transform(cells, lambda cell: trim(cell, ' ')) AS texts FROM ({_rows_below_header_sql("1")})
          WHERE target_table = 'sheet_ints' AND len(header) = 4 AND cells <> header)
    QUALIFY bool_and(list_bool_and(list_transform(texts, lambda text:
                text = '' OR regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INT) IS NOT NULL)))
            OVER (PARTITION BY load_id)"""

SPEND_TABLE = rf"""
    SELECT load_id, row_no, try_cast(texts[1] AS DATE) AS spend_date, texts[2] AS channel, texts[3] AS campaign,
           try_cast(trim(texts[4], ' ') AS DOUBLE) AS cost,
           try_cast(trim(texts[5], '% ') AS DOUBLE) / if(ends_with(texts[5], '%'), 100, 1) AS rate
    FROM (SELECT *, list_transform(cells, lambda cell: regexp_replace(cell, '[$,]', '', 'g')) AS texts
          FROM ({_DATA_ROWS}) WHERE target_table = 'channel_spend' AND len(header) = 5)
    QUALIFY bool_and(
        (texts[1] = '' OR regexp_full_match(texts[1], '\d\d\d\d-\d\d-\d\d') AND spend_date IS NOT NULL)
        AND (texts[4] = '' OR regexp_full_match(texts[4], {_DECIMAL_PATTERN}))
        AND (texts[5] = ''
             OR regexp_full_match(if(ends_with(texts[5], '%'), trim(texts[5], '%'), texts[5]), {_DECIMAL_PATTERN}))
    ) OVER (PARTITION BY load_id)"""

HEADER_DRIFT = f"""
    WITH headers AS (
        SELECT s.load_id, s.target_table, l.tab, g.cells AS header,
               count(*) OVER (PARTITION BY s.target_table, g.cells) AS loads
        FROM sheet_loads s LEFT JOIN ({LOADED_TABS}) l USING (load_id)
        LEFT JOIN ({GRID_ROWS}) g ON g.sheet_id = l.sheet_id AND g.tab = l.tab AND g.row_no = l.header_line)
    SELECT load_id, target_table, header,
           CASE WHEN tab IS NULL THEN 'no_tab' WHEN header IS NULL THEN 'no_header' WHEN header = usual THEN 'same'
                WHEN list_sort(header) = list_sort(usual) THEN 'reordered'
                WHEN len(header) = len(usual) THEN 'renamed' ELSE 'resized' END AS verdict
    FROM (SELECT *, first_value(header) OVER (PARTITION BY target_table
                                              ORDER BY header IS NULL, loads DESC, load_id) AS usual
          FROM headers)"""
