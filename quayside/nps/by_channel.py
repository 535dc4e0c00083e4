"""NPS by acquisition channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.scores import pooled_nps, nps_aggregates
from quayside.functions.times import period_of
from quayside.nps.daily import filter_dated_responses
from quayside.operators.columns import drop_null_rows
from quayside.operators.sequences import (
    sort_into_slices,
    lag_ignore_nulls,
    with_window_columns,
)


def nps_by_channel_pair(channel_summary: DataFrame, responses: DataFrame) -> DataFrame:
    """Count identified users and compute NPS over all their responses, grouped by first and last channel."""
    user_totals = responses.groupBy("userid").agg(*nps_aggregates(F.col("score")))
    return (
        drop_null_rows(channel_summary, "userid")
        .join(user_totals, "userid", "left")
        .groupBy("first_channel", "last_channel")
        .agg(
            F.count("*").alias("user_count"),
            F.zeroifnull(F.sum("responses")).alias("responses"),
            pooled_nps().alias("nps"),
        )
    )


def nps_by_last_touch(touches: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute monthly NPS per channel using last-touch attribution.

    Each response gets the channel of the user's last touch at or before it, or null if there is none.
    The as-of join avoids pairing rows: touches and responses are unioned and sorted per user, and the
    latest channel is forward-filled onto each response.
    """
    created_at = F.col("created_at")
    # Anonymous responses have no touches, so their timestamps can be truncated to the month.
    ts = F.when(
        F.col("userid").isNull(), period_of(created_at, "month").cast("timestamp_ntz")
    ).otherwise(created_at)
    totals = (
        filter_dated_responses(responses)
        .groupBy("userid", ts.alias("ts"))
        .agg(*nps_aggregates(F.col("score")))
    )
    events = touches.unionByName(totals, allowMissingColumns=True)
    sorted_events = sort_into_slices(
        events, ["userid"], ["ts", F.col("sessionid").asc_nulls_last(), "channel"]
    )
    return (
        with_window_columns(
            sorted_events, ["userid"], credited=lag_ignore_nulls("channel")
        )
        .filter(F.col("responses").isNotNull())
        .groupBy(
            period_of(F.col("ts"), "month").alias("month_start"),
            F.col("credited").alias("channel"),
        )
        .agg(F.sum("responses").alias("responses"), pooled_nps().alias("nps"))
    )
