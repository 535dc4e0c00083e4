"""Extract headers and data rows from spreadsheet tabs.

``tabs_df`` has one row per tab: ``sheet_id``, ``tab`` (the title), ``tab_index`` and ``grid``, a 2D array of
cells. ``loads_df`` configures the loads: ``load_id``, ``sheet_id``, ``tab`` (null for the first tab) and
``header_line`` (1-based; null means 1). Null cells become ``''``, and rows are padded with ``''`` to match
the widest row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.columns import with_column_no_pushdown
from quayside.operators.joins import lookup_join, salted_join
from quayside.session import checkpoint


def fill_default_tab_titles(loads_df: DataFrame, tabs_df: DataFrame) -> DataFrame:
    """Fill a load's null ``tab`` with the title of its workbook's first tab, without reading ``grid``."""
    first_tabs_df = tabs_df.groupBy("sheet_id").agg(
        F.min(F.struct("tab_index", "tab"))["tab"].alias("_first")
    )
    joined_df = lookup_join(loads_df, first_tabs_df, ["sheet_id"], "left")
    return joined_df.withColumn("tab", F.coalesce("tab", "_first")).drop("_first")


def with_grid_shape(tabs_df: DataFrame) -> DataFrame:
    """Add the grid's ``height`` (row count) and ``width`` (cell count of its widest row)."""
    width = F.coalesce(F.array_max(F.transform("grid", F.array_size)), F.lit(0))
    return with_column_no_pushdown(tabs_df, "width", width).withColumn(
        "height", F.array_size("grid")
    )


def promote_header(tabs_df: DataFrame, header_line: Column | int = 1) -> DataFrame:
    """Add ``header_line`` and that row as ``header`` (null if out of range) to :func:`with_grid_shape` output."""
    df = tabs_df.withColumn("header_line", F.coalesce(F.lit(header_line), F.lit(1)))
    return df.withColumn(
        "header",
        F.when(_has_header(), _pad_row(F.get("grid", F.col("header_line") - 1))),
    )


def join_loads_to_tabs(loads_df: DataFrame, tabs_df: DataFrame) -> DataFrame:
    """Join each load to its tab by exact title, adding the tab's grid, shape and header.

    ``reason`` is ``no_tab``, ``no_header`` or null. It is derived from the shape, which is computed before the
    join, so listing failed loads does not shuffle grids. Salting handles skew when many loads share one tab.
    """
    joined_df = salted_join(
        with_grid_shape(tabs_df),
        fill_default_tab_titles(loads_df, tabs_df),
        ["sheet_id", "tab"],
        "right",
    )
    reason = F.when(F.col("height").isNull(), "no_tab").when(
        ~_has_header(), "no_header"
    )
    return promote_header(joined_df, F.col("header_line")).withColumn("reason", reason)


def grid_rows(tabs_df: DataFrame) -> DataFrame:
    """Explode ``grid`` into rows with a 1-based ``row_no`` and ``cells`` padded to ``width``."""
    exploded_df = tabs_df.select(
        "*", F.posexplode("grid").alias("row_no", "cells")
    ).drop("grid")
    return exploded_df.withColumns(
        {"row_no": F.col("row_no") + 1, "cells": _pad_row(F.col("cells"))}
    )


def explode_rows_below_header(tabs_df: DataFrame) -> DataFrame:
    """Explode the rows below the header in :func:`promote_header` output, skipping tabs with no header."""
    return grid_rows(tabs_df.filter(_has_header())).filter(
        F.col("row_no") > F.col("header_line")
    )


def data_rows_array() -> Column:
    """Build an ordered array of ``(row_no, cells)`` data rows from :func:`promote_header` output.

    Title rows above the header and repeated header rows are excluded. Blank rows are kept.
    """
    rows = F.transform(
        "grid",
        lambda row, index: F.struct(
            (index + 1).alias("row_no"), _pad_row(row).alias("cells")
        ),
    )
    return F.filter(
        rows,
        lambda row: (row["row_no"] > F.col("header_line"))
        & (row["cells"] != F.col("header")),
    )


def explode_data_rows(tabs_df: DataFrame) -> DataFrame:
    """Explode ``grid`` into one row per element of :func:`data_rows_array`."""
    return tabs_df.select("*", F.inline(data_rows_array())).drop("grid")


def detect_header_drift(loads_df: DataFrame, tabs_df: DataFrame) -> DataFrame:
    """Compare each load's header with the most common header for its ``target_table``.

    Cells are mapped to columns by position, so a ``reordered``, ``renamed`` or ``resized`` header indicates
    that values may be loaded into the wrong columns.
    """
    headers_df = checkpoint(
        join_loads_to_tabs(loads_df, tabs_df).select(
            "load_id", "target_table", "header", "reason"
        )
    )
    baseline_df = (
        headers_df.filter(F.col("header").isNotNull())
        .groupBy("target_table", "header")
        .agg(F.struct(-F.count("*"), F.min("load_id")).alias("rank"))
        .groupBy("target_table")
        .agg(F.min_by("header", "rank").alias("usual"))
    )
    drift_type = (
        F.when(F.col("header") == F.col("usual"), "same")
        .when(F.sort_array("header") == F.sort_array("usual"), "reordered")
        .when(F.size("header") == F.size("usual"), "renamed")
        .otherwise("resized")
    )
    return lookup_join(headers_df, baseline_df, ["target_table"], "left").select(
        "load_id",
        "target_table",
        "header",
        F.coalesce("reason", drift_type).alias("verdict"),
    )


def _has_header() -> Column:
    return F.col("header_line").between(1, F.col("height"))


def _pad_row(row: Column) -> Column:
    blanks = F.array_repeat(F.lit(""), F.col("width"))
    return F.zip_with(
        F.coalesce(row, blanks), blanks, lambda cell, blank: F.coalesce(cell, blank)
    )
