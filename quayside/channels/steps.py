"""Intermediate results of the channel summary, for debugging a user's channel attribution."""

from pyspark.sql import DataFrame, SparkSession

from quayside.channels.queries import read_channels, read_sessions
from quayside.channels.summary import first_last_channels
from quayside.channels.touches import join_session_times
from quayside.operators.joins import lookup_join


def distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session rows with redelivered duplicates removed."""
    return read_channels(spark, data_dir).distinct()


def sessions_with_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join distinct session rows to their timestamps. ``ts`` is null for unmatched sessions."""
    return join_session_times(*read_sessions(spark, data_dir)).select(
        "userid", "sessionid", "channel", "ts"
    )


def sessions_with_first_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every session row with its user's first-touch channel."""
    return _join_channel_summary(*read_sessions(spark, data_dir)).drop("last_channel")


def sessions_with_last_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every session row with its user's last-touch channel."""
    return _join_channel_summary(*read_sessions(spark, data_dir)).drop("first_channel")


def _join_channel_summary(sessions: DataFrame, times: DataFrame) -> DataFrame:
    return lookup_join(
        sessions, first_last_channels(sessions, times), ["userid"], null_safe=True
    )
