"""Run the sheet jobs and reports on a directory of input tables. Each job writes to a new workspace."""

from pyspark.sql import DataFrame, SparkSession

from quayside.sheets.exports import export_tabs
from quayside.sheets.grids import detect_header_drift
from quayside.sheets.loads import load_integer_sheets, load_spend_sheets
from quayside.sources.datasets import read_dataset
from quayside.sources.tables import scan_table
from quayside.workspace import Workspace


def read_sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the load configurations and the spreadsheet tabs."""
    return read_dataset(spark, data_dir, "sheet_loads"), read_dataset(
        spark, data_dir, "sheet_tabs"
    )


def sheet_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four-column integer table from its tabs via staged CSV and return it."""
    target = Workspace.create(spark).table("sheet_ints")
    load_integer_sheets(*read_sheets(spark, data_dir), target)
    return scan_table(spark, target)


def sheet_spend_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed channel spend table from its tabs and return it."""
    target = Workspace.create(spark).table("channel_spend")
    load_spend_sheets(*read_sheets(spark, data_dir), target)
    return scan_table(spark, target)


def sheet_export_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each configured tab as a CSV file and return the cleaned cells."""
    workspace = Workspace.create(spark)
    return export_tabs(
        *read_sheets(spark, data_dir),
        workspace.path("exports"),
        workspace.table("failed_exports")
    )


def sheet_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's header with the most common header for its target table."""
    return detect_header_drift(*read_sheets(spark, data_dir))
