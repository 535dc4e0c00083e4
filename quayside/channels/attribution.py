"""Channel transitions and multi-touch attribution models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.channels.touches import TOUCH_ORDER_COLUMNS, merge_spans
from quayside.functions.basics import safe_divide
from quayside.functions.scores import is_promoter
from quayside.functions.times import seconds_between
from quayside.operators.joins import lookup_join
from quayside.operators.markov import success_without_each
from quayside.operators.sequences import (
    lead_value,
    sort_into_slices,
    lag_ignore_nulls,
    with_window_columns,
)
from quayside.session import checkpoint


def transitions(touches: DataFrame) -> DataFrame:
    """Return the count, share and mean gap in seconds of each channel transition between consecutive touches."""
    sorted_touches = sort_into_slices(touches, ["userid"], TOUCH_ORDER_COLUMNS)
    lagged_touches = with_window_columns(
        sorted_touches,
        ["userid"],
        from_channel=lag_ignore_nulls("channel"),
        from_ts=lag_ignore_nulls("ts"),
    )
    transition_stats = (
        lagged_touches.filter(F.col("from_channel").isNotNull())
        .groupBy("from_channel", F.col("channel").alias("to_channel"))
        .agg(
            F.count("*").alias("moves"),
            F.avg(seconds_between(F.col("from_ts"), F.col("ts"))).alias(
                "mean_gap_seconds"
            ),
        )
    )
    share = safe_divide(
        F.col("moves"), F.sum("moves").over(Window.partitionBy("from_channel"))
    )
    return transition_stats.select(
        "from_channel", "to_channel", "moves", share.alias("share"), "mean_gap_seconds"
    )


def attribution_credit(spans_with_counts: DataFrame) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution per channel, with one unit of credit per user."""
    touch_count = F.sum("touch_count")
    user_channel_spans = checkpoint(
        merge_spans(
            spans_with_counts, ["userid", "channel"], touch_count.alias("touch_count")
        )
    )
    user_spans = merge_spans(
        user_channel_spans, ["userid"], touch_count.alias("user_touches")
    )
    return (
        lookup_join(
            user_channel_spans.select("userid", "channel", "touch_count"),
            user_spans,
            ["userid"],
        )
        .groupBy("channel")
        .agg(
            F.count_if(F.col("channel") == F.col("first_channel")).alias(
                "first_credit"
            ),
            F.count_if(F.col("channel") == F.col("last_channel")).alias("last_credit"),
            F.sum(F.col("touch_count") / F.col("user_touches")).alias("linear_credit"),
        )
    )


def removal_effect(touches: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the relative drop in the probability of gaining a promoter when each channel is removed.

    A user's path is their sequence of touches, ending in success if they ever scored 9 or 10 and failure otherwise.
    Transition counts across all users define a first-order Markov chain.
    """
    sorted_touches = sort_into_slices(touches, ["userid"], TOUCH_ORDER_COLUMNS)
    paths = with_window_columns(
        sorted_touches,
        ["userid"],
        before=lag_ignore_nulls("channel"),
        next_state=lead_value("channel"),
    )
    promoters = (
        responses.filter(is_promoter(F.col("score")))
        .select("userid", F.lit(True).alias("won"))
        .distinct()
    )

    # Only a path's final transition needs the user's outcome, so pre-aggregate all others before the join.
    final_step_userid = F.when(F.col("next_state").isNull(), F.col("userid")).alias(
        "userid"
    )
    partial_counts = paths.groupBy(
        F.col("channel").alias("state"), "next_state", final_step_userid
    ).agg(
        F.count("*").alias("steps"),
        F.count_if(F.col("before").isNull()).alias("starts"),
    )
    transition_counts = (
        lookup_join(partial_counts, promoters, ["userid"], "left")
        .groupBy("state", "next_state")
        .agg(
            F.sum("steps").alias("steps"),
            F.sum("starts").alias("starts"),
            F.count("won").alias("successes"),
        )
    )
    success_rates = success_without_each(transition_counts).withColumnRenamed(
        "state", "channel"
    )
    return success_rates.withColumn(
        "removal_effect", 1 - safe_divide(F.col("rate_without"), F.col("base_rate"))
    )
