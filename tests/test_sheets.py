"""Tests for sheet loads and exports, including reruns, error reports and output files."""

import csv

from quayside.sheets.exports import export_tabs
from quayside.sheets.loads import SheetTableSpec, load_sheets
from quayside.sheets.workbooks import scan_sheet_tab, write_workbook_files
from quayside.sources.datasets import SCHEMAS
from quayside.sources.tables import scan_table, get_table_location
from tests.support import as_multiset, local_path

HEADER = ["item", "cost $", "rate"]
REPORT_GRID = [
    ["Report"],
    HEADER,
    ["Seoul, KR", "$1,200", "50%"],
    HEADER,
    [],
    ['a "pen"\n', "$3", "1,250%"],
]


def make_tabs_df(spark, **grids):
    return spark.createDataFrame(
        [("book", title, 0, grid) for title, grid in grids.items()],
        SCHEMAS["sheet_tabs"],
    )


def make_loads_df(spark, *loads):
    rows = [
        (load_id, "book", title, "any", *options)
        for load_id, (title, *options) in enumerate(loads, 1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["sheet_loads"])


def test_load_overwrites_its_rows_only_on_success(spark, workspace, target):
    titles = ["changed", "emptied", "invalid", "wide", "blank", "gone"]
    loads_df = make_loads_df(spark, *[(title, None, None, None) for title in titles])
    export_table = workspace.table("export")
    table_spec = SheetTableSpec("number INT", trim=True)
    load_sheets(
        loads_df,
        make_tabs_df(spark, **dict.fromkeys(titles, [["n"], ["1"]])),
        table_spec,
        target,
        export_table,
    )

    grids = {
        "changed": [["n"], [" 2"], [None]],
        "emptied": [["n"]],
        "invalid": [["n"], ["2"], ["x"]],
        "blank": [],
    }
    failures_df = load_sheets(
        loads_df,
        make_tabs_df(spark, **grids, wide=[["n"], ["2", "3"]]),
        table_spec,
        target,
        export_table,
    )
    unchanged_rows = [(load_id, 2, 1) for load_id in (3, 4, 5, 6)]
    assert as_multiset(scan_table(spark, target)) == as_multiset(
        [(1, 2, 2), (1, 3, None), *unchanged_rows]
    )
    assert sorted(map(tuple, failures_df.collect())) == [
        (3, "invalid_cell", 3, "number"),
        (4, "wrong_width", None, None),
        (5, "no_header", None, None),
        (6, "no_tab", None, None),
    ]
    staged_csvs = [
        file.read_text()
        for file in local_path(get_table_location(spark, export_table)).glob("*.csv")
    ]
    assert {text.partition("\n")[0] for text in staged_csvs} == {
        "load_id,row_no,number"
    }


def test_exports_apply_cleaning_options_and_overwrite_previous_files(
    spark, target, tmp_path
):
    for name in ("1.csv", "3.csv"):
        (tmp_path / name).write_text("earlier export\n")
    loads_df = make_loads_df(
        spark,
        ("report", 2, True, True),
        ("report", 2, None, None),
        ("report", 2, False, True),
    )
    export_tabs(
        loads_df, make_tabs_df(spark, report=REPORT_GRID), str(tmp_path), target
    )

    def read_export(load_id):
        with open(tmp_path / f"{load_id}.csv", newline="", encoding="utf-8") as file:
            return list(csv.reader(file))

    assert read_export(1) == [
        HEADER,
        ["Seoul KR", "1200", "0.5"],
        ["", "", ""],
        ['a "pen"\n', "3", "12.5"],
    ]
    assert read_export(2) == [HEADER, REPORT_GRID[2], ["", "", ""], REPORT_GRID[5]]
    assert read_export(3) == [["earlier export"]]
    assert as_multiset(scan_table(spark, target)) == as_multiset(
        [(3, "bad_percentage")]
    )


def test_scan_sheet_tab_reads_exported_workbooks(spark, workspace):
    tabs = [
        ("a", "z", 0, [["1", None], [], None]),
        ("a", "counts", 1, [["2"]]),
        ("b", "Counts", 0, [["3"]]),
    ]
    workbook_dir = workspace.path("workbooks")
    write_workbook_files(
        spark.createDataFrame(tabs, SCHEMAS["sheet_tabs"]), workbook_dir
    )
    assert [
        tuple(row) for row in scan_sheet_tab(spark, workbook_dir, "counts").collect()
    ] == [("a", 1, "counts", ["2"])]
    assert sorted(map(tuple, scan_sheet_tab(spark, workbook_dir).collect())) == [
        ("a", 1, "z", ["1", ""]),
        ("a", 2, "z", ["", ""]),
        ("a", 3, "z", ["", ""]),
        ("b", 1, "Counts", ["3"]),
    ]
