"""Run the name list jobs and reports on a directory of input tables. Jobs write to a new workspace."""

from pyspark.sql import DataFrame, SparkSession

from quayside.names import classifier, lists
from quayside.sources.datasets import read_dataset
from quayside.sources.tables import scan_table
from quayside.workspace import Workspace


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "name_gender_files")


def name_gender_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the name table from the latest loadable file per URL and return it."""
    target_table = Workspace.create(spark).table("name_gender")
    lists.refresh_lists(read_files(spark, data_dir), target_table)
    return scan_table(spark, target_table)


def name_file_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines that prevent downloaded lists from loading."""
    return lists.find_malformed_lines(read_files(spark, data_dir))


def name_gender_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the current lists into a single lookup table."""
    return lists.build_gender_lookup(read_files(spark, data_dir))


def name_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added or removed in each version of a list."""
    return lists.diff_list_versions(read_files(spark, data_dir))


def name_gender_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a new model, and return its predictions for the holdout set."""
    model_table = Workspace.create(spark).table("name_endings")
    return classifier.train_and_evaluate(read_files(spark, data_dir), model_table)
