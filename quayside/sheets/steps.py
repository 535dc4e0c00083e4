"""Intermediate results of the sheet loads, for debugging how a tab was parsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.cells import is_percentage, percent_to_fraction, strip_currency
from quayside.sheets.grids import (
    explode_data_rows,
    join_loads_to_tabs,
    explode_rows_below_header,
)
from quayside.sheets.queries import read_sheets


def cells_below_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's cells with their column headers, excluding the header row and any title rows above it."""
    return _cells(
        explode_rows_below_header(join_loads_to_tabs(*read_sheets(spark, data_dir)))
    )


def data_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells below the header, excluding repeated header rows."""
    return _cells(explode_data_rows(join_loads_to_tabs(*read_sheets(spark, data_dir))))


def cells_without_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data cells with a ``stripped`` column that has dollar signs and commas removed."""
    return data_cells(spark, data_dir).withColumn(
        "stripped", strip_currency(F.col("cell"))
    )


def cells_as_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data cells with a ``fraction`` column, which is null unless the cell is a valid percentage."""
    stripped = F.col("stripped")
    fraction = F.when(is_percentage(stripped), percent_to_fraction(stripped))
    return (
        cells_without_currency(spark, data_dir)
        .withColumn("fraction", fraction)
        .drop("stripped")
    )


def _cells(rows_df: DataFrame) -> DataFrame:
    cells_df = rows_df.select(
        "load_id", "row_no", F.posexplode(F.arrays_zip("header", "cells"))
    )
    col_no = (F.col("pos") + 1).alias("col_no")
    return cells_df.select(
        "load_id", "row_no", col_no, "col.header", F.col("col.cells").alias("cell")
    )
