"""Join sessions to their timestamps without fan-out from duplicate rows.

Most reports need only *spans*: rows that summarise several touches by the first and last one, stored in
``FIRST_TOUCH_COLUMNS`` and ``LAST_TOUCH_COLUMNS``. For a single report, build spans directly from the two tables.
For several, join once: materialise :func:`touches` and pass it to each report, as is or via :func:`touches_to_spans`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import day_of, period_of
from quayside.operators.columns import drop_null_rows
from quayside.operators.joins import lookup_join, salted_join

TOUCH_ORDER_COLUMNS = ["ts", "sessionid", "channel"]
FIRST_TOUCH_COLUMNS = [f"first_{name}" for name in TOUCH_ORDER_COLUMNS]
LAST_TOUCH_COLUMNS = [f"last_{name}" for name in TOUCH_ORDER_COLUMNS]


def touches(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Return all touches. Both inputs are deduplicated first, so the join emits no redundant rows."""
    return salted_join(
        drop_null_rows(sessions).distinct(),
        drop_null_rows(times).distinct(),
        ["sessionid"],
    )


def join_session_times(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Like :func:`touches`, but keep rows with nulls and sessions without a timestamp."""
    return salted_join(sessions.distinct(), times.distinct(), ["sessionid"], "left")


def session_spans(sessions: DataFrame, times: DataFrame, *periods: Column) -> DataFrame:
    """Return each session row with its first and last touch, either overall or grouped by ``periods``.

    Timestamps are aggregated before the join, so it emits one row per session row and period, even for a
    skewed session ID with many users and timestamps.
    """
    ts_bounds = (
        drop_null_rows(times)
        .groupBy("sessionid", *periods)
        .agg(*_min_max_ts_aggregates())
    )
    # Deduplicating sessions costs an extra shuffle, which only pays off if the join would multiply the duplicates.
    valid_sessions = (
        drop_null_rows(sessions).distinct() if periods else drop_null_rows(sessions)
    )
    return _add_span_columns(lookup_join(valid_sessions, ts_bounds, ["sessionid"]))


def monthly_spans(sessions: DataFrame, times: DataFrame) -> DataFrame:
    return session_spans(
        sessions, times, period_of(F.col("ts"), "month").alias("month")
    )


def daily_spans(sessions: DataFrame, times: DataFrame) -> DataFrame:
    return session_spans(sessions, times, day_of(F.col("ts")).alias("day"))


def spans_with_touch_counts(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Return one span per distinct session row, with its ``touch_count``."""
    distinct_times = drop_null_rows(times).distinct()
    session_stats = distinct_times.groupBy("sessionid").agg(
        *_min_max_ts_aggregates(), F.count("*").alias("touch_count")
    )
    return _add_span_columns(
        lookup_join(drop_null_rows(sessions).distinct(), session_stats, ["sessionid"])
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Merge spans into one per key, from the earliest touch to the latest, and compute any extra ``aggregates``.

    Min and max are partially aggregated before the shuffle and are unaffected by row order or duplicates.
    """
    touch_bounds = [
        F.min(F.struct(*FIRST_TOUCH_COLUMNS)).alias("_first"),
        F.max(F.struct(*LAST_TOUCH_COLUMNS)).alias("_last"),
    ]
    merged = spans.groupBy(*keys).agg(*touch_bounds, *aggregates)
    return merged.select("*", "_first.*", "_last.*").drop("_first", "_last")


def touches_to_spans(touches_df: DataFrame) -> DataFrame:
    """Convert each touch to a single-touch span."""
    return _add_span_columns(
        touches_df.withColumns(
            {"first_ts": F.col("ts"), "last_ts": F.col("ts"), "touch_count": F.lit(1)}
        )
    )


def _min_max_ts_aggregates() -> list[Column]:
    return [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]


def _add_span_columns(df: DataFrame) -> DataFrame:
    span_columns = {
        f"{prefix}_{name}": F.col(name)
        for prefix in ("first", "last")
        for name in ("sessionid", "channel")
    }
    return df.withColumns(span_columns)
