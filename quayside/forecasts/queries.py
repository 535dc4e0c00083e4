"""Run the forecast jobs and reports on a directory of input tables. Jobs write their output to a new workspace."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.forecasts import history, replies
from quayside.operators.merge import get_latest_per_key
from quayside.plans.writes import overwrite_table
from quayside.sources.datasets import read_dataset
from quayside.sources.tables import scan_table
from quayside.workspace import Workspace


def read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "forecast_responses")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "forecast_versions")


def forecast_local_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast day with its UTC date and its local date."""
    return replies.compute_local_dates(
        read_replies(spark, data_dir),
        read_dataset(spark, data_dir, "forecast_locations"),
    )


def forecast_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of forecast versions with their validity periods."""
    target_table = Workspace.create(spark).table("forecast_revisions")
    return overwrite_table(
        history.build_revision_history(read_history(spark, data_dir)), target_table
    )


def forecast_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the merged forecast table."""
    return history.get_forecasts_as_of(read_history(spark, data_dir), as_of)


def forecast_drift_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift between early and final forecasts by location and lead time."""
    return history.drift_by_lead(read_history(spark, data_dir))


def forecast_correction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, write and return the linear correction model for each lead time."""
    target_table = Workspace.create(spark).table("forecast_corrections")
    return overwrite_table(
        history.fit_corrections(read_history(spark, data_dir)), target_table
    )


def forecast_corrected_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetched forecast per location and date, corrected by the model for its lead time."""
    versions_df = replies.to_forecast_versions(
        replies.filter_usable_replies(
            replies.parse_replies(read_replies(spark, data_dir))
        )
    )
    latest_df = get_latest_per_key(versions_df, replies.FORECAST_KEY, "created_date")
    return history.apply_corrections(
        latest_df, forecast_correction_model(spark, data_dir)
    )
