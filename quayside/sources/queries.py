"""Validate, export and store the tables in an input directory. Output is written to a new workspace."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from quayside.sources.csv_validation import find_first_errors
from quayside.sources.datasets import SURVEY_SCHEMA, read_dataset
from quayside.sources.tables import scan_table
from quayside.workspace import Workspace


def csv_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first error in each staged survey export that a bulk load would reject."""
    return find_first_errors(
        read_dataset(spark, data_dir, "nps_csv_files"), SURVEY_SCHEMA
    )


def survey_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the survey responses to a catalog table and read it back by its qualified name."""
    return scan_table(
        spark,
        Workspace.create(spark).copy_of(
            read_dataset(spark, data_dir, "nps_responses"), "nps"
        ),
    )
