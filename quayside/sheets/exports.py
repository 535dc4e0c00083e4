"""Export tabs as CSV files, one per load, with their original headers.

In addition to the columns described in :mod:`quayside.sheets.grids`, each load has the boolean flags
``remove_dollar_comma`` and ``rate_to_float``. A null flag is treated as false.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.cells import (
    to_csv_line,
    is_percentage,
    percent_to_fraction,
    strip_currency,
)
from quayside.operators.columns import with_column_no_pushdown
from quayside.plans.writes import overwrite_table
from quayside.session import checkpoint
from quayside.sheets.grids import data_rows_array, join_loads_to_tabs
from quayside.sources.files import write_documents


def clean_tabs(loads_df: DataFrame, tabs_df: DataFrame) -> DataFrame:
    """Return one row per load with its ``header``, cleaned ``rows`` and failure ``reason``, if any.

    A cleaned cell has ``number`` set if it is a converted percentage, and ``text`` otherwise. Each tab stays
    in a single DataFrame row throughout, which preserves its row order without a sort.
    """

    def clean_row(row: Column) -> Column:
        return row.withField("cells", F.transform(row["cells"], _clean_cell))

    def has_invalid_cell(row: Column) -> Column:
        return F.exists(
            row["cells"], lambda cell: cell["text"].isNull() & cell["number"].isNull()
        )

    cleaned_df = with_column_no_pushdown(
        join_loads_to_tabs(loads_df, tabs_df),
        "rows",
        F.transform(data_rows_array(), clean_row),
    )
    reason = F.coalesce(
        "reason", F.when(F.exists("rows", has_invalid_cell), "bad_percentage")
    )
    return cleaned_df.select("load_id", "header", "rows", reason.alias("reason"))


def export_tabs(
    loads_df: DataFrame, tabs_df: DataFrame, output_dir: str, failures_table: str
) -> DataFrame:
    """Write each load to ``<output_dir>/<load_id>.csv`` and return the exported cells, one per row.

    Each file overwrites the load's previous export. Failed loads keep their previous export and are recorded
    in ``failures_table``.
    """
    cleaned_df = checkpoint(clean_tabs(loads_df, tabs_df))
    overwrite_table(
        cleaned_df.filter(F.col("reason").isNotNull()).select("load_id", "reason"),
        failures_table,
    )
    valid_df = cleaned_df.filter(F.col("reason").isNull())

    def format_row(row: Column) -> Column:
        values = F.transform(
            row["cells"],
            lambda cell: F.coalesce(cell["text"], cell["number"].cast("string")),
        )
        return to_csv_line(values)

    body = F.concat(
        to_csv_line(F.col("header")), F.array_join(F.transform("rows", format_row), "")
    )
    write_documents(
        valid_df.select(
            F.format_string("%d.csv", "load_id").alias("name"), body.alias("body")
        ),
        output_dir,
    )
    return (
        valid_df.select("load_id", "header", F.inline("rows"))
        .select(
            "load_id",
            "row_no",
            F.posexplode(F.arrays_zip("header", "cells")).alias("index", "cell"),
        )
        .select(
            "load_id",
            "row_no",
            (F.col("index") + 1).alias("col_no"),
            "cell.header",
            F.col("cell.cells.text").alias("cell_text"),
            F.col("cell.cells.number").alias("cell_number"),
        )
    )


def _clean_cell(cell: Column) -> Column:
    text = F.when(F.col("remove_dollar_comma"), strip_currency(cell)).otherwise(cell)
    should_convert = F.col("rate_to_float").eqNullSafe(True) & is_percentage(text)
    number = F.when(should_convert, percent_to_fraction(text))
    return F.struct(F.when(~should_convert, text).alias("text"), number.alias("number"))
