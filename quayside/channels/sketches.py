"""Approximate audience counts using mergeable, bounded-size sketches, which avoid shuffling user IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import day_of
from quayside.operators.columns import drop_null_rows
from quayside.operators.days import trailing_days_window
from quayside.operators.sequences import (
    sort_into_slices,
    row_number,
    with_window_columns,
)

# Each sketch has 2^14 registers (HLL) or samples (theta), giving a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
_CHANNELS_PER_BLOCK = 32


def daily_user_sketches(spans: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of users per ``channel`` and ``activity_date`` from single-day spans."""
    by_channel_and_day = spans.groupBy(
        "channel", day_of(F.col("first_ts")).alias("activity_date")
    )
    return by_channel_and_day.agg(
        F.hll_sketch_agg("userid", HLL_LG_CONFIG_K).alias("sketch")
    )


def estimate_trailing_users(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate each channel's distinct users over a trailing window (``users_<days>``) from daily sketches only."""
    merged_sketch = F.hll_union_agg("sketch").over(
        trailing_days_window("activity_date", ["channel"], days - 1)
    )
    return sketches.select(
        "channel",
        "activity_date",
        F.hll_sketch_estimate(merged_sketch).alias(f"users_{days}"),
    )


def estimate_audience_overlap(sessions: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of channels using theta sketches.

    The output has one row per pair, computed from one sketch per channel. Channels are grouped into blocks,
    and each block is joined with itself and all earlier blocks, so a sketch is shuffled once per block rather
    than once per pair. User-level rows are never self-joined.
    """
    channel_sketches = (
        drop_null_rows(sessions, "userid", "channel")
        .groupBy("channel")
        .agg(F.theta_sketch_agg("userid", HLL_LG_CONFIG_K).alias("sketch"))
    )
    numbered_sketches = with_window_columns(
        sort_into_slices(channel_sketches, [], ["channel"]), [], number=row_number()
    )
    block_id = F.expr(f"(number - 1) DIV {_CHANNELS_PER_BLOCK}").alias("block")
    blocks = numbered_sketches.groupBy(block_id).agg(
        F.collect_list(F.struct("channel", "sketch")).alias("earlier")
    )
    replicated_blocks = blocks.select(
        F.explode(F.sequence(F.lit(0), "block")).alias("block"),
        F.col("earlier").alias("later"),
    )
    pairs = (
        blocks.join(replicated_blocks, "block")
        .select(F.inline("earlier").alias("channel_a", "a"), "later")
        .select("channel_a", "a", F.inline("later").alias("channel_b", "b"))
        .filter("channel_a < channel_b")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", HLL_LG_CONFIG_K))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "channel_a",
        "channel_b",
        union_size.alias("either_users"),
        intersection_size.alias("both_users"),
    )


def find_heavy_users(sessions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters with at least ``min_share`` of a channel's rows, in one pass with a frequent-items sketch.

    The error in a user's share is at most ``0.1 * min_share`` and the threshold is ``0.75 * min_share``, so every
    user at or above ``min_share`` is reported and no user below ``0.5 * min_share`` is.
    """
    threshold = 0.75 * min_share
    # The sketch's error is at most 3.5 / counters, and at most 1 / threshold users can reach the threshold.
    top_users = F.call_function(
        "approx_top_k",
        F.col("userid"),
        F.lit(int(1 / threshold) + 1),
        F.lit(int(35 / min_share)),
    )
    return (
        drop_null_rows(sessions, "userid", "channel")
        .groupBy("channel")
        .agg(top_users.alias("top"), F.count("*").alias("channel_rows"))
        .select("channel", F.inline("top").alias("userid", "user_rows"), "channel_rows")
        .filter(F.col("user_rows") >= threshold * F.col("channel_rows"))
    )
