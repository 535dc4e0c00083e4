"""Run the channel jobs and reports on a directory of input tables. Jobs publish to a new workspace."""

from pyspark.sql import DataFrame, SparkSession

from quayside.channels import (
    attribution,
    audience,
    identity,
    segments,
    sketches,
    visits,
)
from quayside.channels.touches import (
    spans_with_touch_counts,
    daily_spans,
    monthly_spans,
    session_spans,
    touches,
)
from quayside.plans.writes import replace_table, overwrite_table
from quayside.sources.datasets import read_dataset
from quayside.sources.tables import scan_table
from quayside.workspace import Workspace


def read_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "user_session_channel")


def read_sessions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the session and session timestamp tables."""
    return read_channels(spark, data_dir), read_dataset(
        spark, data_dir, "session_timestamp"
    )


def channel_monthly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, active users and new users per month and channel, with monthly totals."""
    return audience.monthly_users(monthly_spans(*read_sessions(spark, data_dir)))


def channel_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention by first-touch channel."""
    return audience.cohort_retention(monthly_spans(*read_sessions(spark, data_dir)))


def channel_cost_per_new_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost per new user for each month and channel from the spend sheets."""
    spend = audience.parse_spend_entries(read_dataset(spark, data_dir, "sheet_tabs"))
    return audience.cost_per_new_user(
        spend, session_spans(*read_sessions(spark, data_dir))
    )


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel-to-channel transition counts, shares and mean time gaps."""
    return attribution.transitions(touches(*read_sessions(spark, data_dir)))


def channel_attribution_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution credit per channel."""
    return attribution.attribution_credit(
        spans_with_touch_counts(*read_sessions(spark, data_dir))
    )


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative drop in the probability of gaining a promoter when each channel is removed."""
    responses = read_dataset(spark, data_dir, "nps_responses")
    return attribution.removal_effect(
        touches(*read_sessions(spark, data_dir)), responses
    )


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked by shared sessions."""
    return identity.find_linked_groups(read_channels(spark, data_dir))


def linked_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel summary with linked accounts treated as one user."""
    return identity.first_last_channels_by_group(
        *read_sessions(spark, data_dir), linked_user_groups(spark, data_dir)
    )


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all visits from the full history in one batch. The streaming job's table must match this result."""
    return visits.format_visit_report(
        visits.merge_partial_visits(
            visits.build_partial_visits(touches(*read_sessions(spark, data_dir)))
        )
    )


def approx_channel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's distinct users over the trailing 28 days from stored daily sketches."""
    table = Workspace.create(spark).table("channel_user_sketches")
    daily_sketches = overwrite_table(
        sketches.daily_user_sketches(daily_spans(*read_sessions(spark, data_dir))),
        table,
    )
    return sketches.estimate_trailing_users(daily_sketches)


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of channels."""
    return sketches.estimate_audience_overlap(read_channels(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely shared or automated accounts: those with about 1% or more of a channel's sessions."""
    return sketches.find_heavy_users(read_channels(spark, data_dir))


def user_channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by channel mix."""
    centroids_table = Workspace.create(spark).table("segment_centres")
    return segments.segment_users(read_channels(spark, data_dir), centroids_table)
