"""Run the data quality audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.channels.queries import read_sessions
from quayside.quality import audits
from quayside.sources.datasets import read_dataset

LOADED_TABLES = (
    "nps_responses",
    "user_session_channel",
    "session_timestamp",
    "forecast_versions",
)

# Feeds expected to deliver rows every day, mapped to their timestamp columns.
FEEDS = {"nps_responses": "created_at", "session_timestamp": "ts"}


def table_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the loaded tables."""
    return audits.profile_tables(
        {name: read_dataset(spark, data_dir, name) for name in LOADED_TABLES}
    )


def daily_volume_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feed's daily row count against its trailing 7-day average."""
    return audits.check_daily_volume(
        {
            name: read_dataset(spark, data_dir, name).select(ts_col)
            for name, ts_col in FEEDS.items()
        }
    )


def nps_replica_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survey response IDs that differ between the source and the warehouse replica."""
    source_df, replica_df = (
        read_dataset(spark, data_dir, name) for name in ("nps_source", "nps_responses")
    )
    return audits.reconcile(source_df, replica_df, ["id"], "received_at")


def session_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that violate the one-to-one relationship between channels and timestamps."""
    return audits.find_invalid_session_keys(*read_sessions(spark, data_dir))


def forecast_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's date ranges that have no forecast and need a backfill."""
    history_df, locations_df = (
        read_dataset(spark, data_dir, name)
        for name in ("forecast_versions", "forecast_locations")
    )
    return audits.find_coverage_gaps(history_df, locations_df)
