"""Sessionise each user's touches into visits separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.channels.touches import TOUCH_ORDER_COLUMNS, merge_spans, touches_to_spans
from quayside.functions.times import epoch_seconds
from quayside.operators.columns import drop_null_rows
from quayside.operators.joins import salted_join

INACTIVITY_GAP = timedelta(minutes=30)

# Number of salt buckets: a user's touches in one interval are spread across at most this many tasks.
_MAX_SPANS_PER_INTERVAL = 32


def build_partial_visits(
    touches_df: DataFrame, inactivity_gap: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Build one span, with its ``touch_count``, per user and tumbling interval of length ``inactivity_gap``.

    Touches in the same interval always belong to the same visit. Pre-aggregating them bounds the rows per day
    for even the busiest account, which protects the per-user window in :func:`merge_partial_visits` from skew.
    """
    interval = _interval(inactivity_gap).alias("_interval")
    partial_visits = merge_spans(
        touches_to_spans(touches_df),
        ["userid", interval],
        F.count("*").alias("touch_count"),
    )
    return partial_visits.drop("_interval")


def build_partial_visits_from_sessions(
    sessions: DataFrame,
    distinct_times: DataFrame,
    inactivity_gap: timedelta = INACTIVITY_GAP,
) -> DataFrame:
    """Like :func:`build_partial_visits`, but from the two source tables, with a bounded number of spans per interval.

    Duplicate touches hash to the same bucket, so a single shuffle both deduplicates and aggregates them.
    """
    joined = salted_join(
        drop_null_rows(sessions),
        drop_null_rows(distinct_times),
        ["sessionid"],
        thin_copies=True,
    )
    bucket_id = _interval(inactivity_gap) * _MAX_SPANS_PER_INTERVAL + F.pmod(
        F.xxhash64(*TOUCH_ORDER_COLUMNS), F.lit(_MAX_SPANS_PER_INTERVAL)
    )
    touches_df = (
        joined.withColumn("_piece", bucket_id)
        .repartition("userid", "_piece")
        .distinct()
    )
    return merge_spans(
        touches_to_spans(touches_df),
        ["userid", "_piece"],
        F.count("*").alias("touch_count"),
    ).drop("_piece")


def merge_partial_visits(
    partial_visits: DataFrame,
    inactivity_gap: timedelta = INACTIVITY_GAP,
    *aggregates: Column
) -> DataFrame:
    """Merge a user's partial or previously merged visits that overlap or are at most ``inactivity_gap`` apart."""
    user_window = Window.partitionBy("userid").orderBy("first_ts", "last_ts")
    previous_max_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_visit_ids = partial_visits.withColumn(
        "_opens", F.col("first_ts") > previous_max_ts + F.lit(inactivity_gap)
    ).withColumn("_visit", F.count_if("_opens").over(user_window))
    touch_count = F.sum("touch_count").alias("touch_count")
    return merge_spans(
        with_visit_ids, ["userid", "_visit"], touch_count, *aggregates
    ).drop("_visit")


def format_visit_report(visits: DataFrame) -> DataFrame:
    """Select the report columns, dropping those needed only to merge visits."""
    return visits.select(
        "userid",
        F.col("first_ts").alias("visit_start"),
        F.col("last_ts").alias("visit_end"),
        "touch_count",
        "first_channel",
        "last_channel",
    )


def _interval(inactivity_gap: timedelta) -> Column:
    return F.floor(epoch_seconds(F.col("ts")) / inactivity_gap.total_seconds())
