"""Intermediate results of the forecast loads, for tracing the lineage of a stored forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.forecasts.queries import read_history, read_replies
from quayside.forecasts.replies import (
    FORECAST_KEY,
    TEMPERATURE_COLUMNS,
    coming_days,
    flatten_forecast,
    parse_replies,
    filter_usable_replies,
)
from quayside.operators.merge import get_latest_per_key, rank_by_recency


def parsed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day count and current-day values of each response that has a ``daily`` array."""
    today = F.get("daily", 0)
    return (
        parse_replies(read_replies(spark, data_dir))
        .filter(F.col("daily").isNotNull())
        .select(
            "response_id",
            F.size("daily").alias("day_count"),
            today["dt"].alias("current_dt"),
            today["temp"]["day"].alias("current_temp"),
        )
    )


def reply_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day count and time range of each usable response, excluding its current day."""
    timestamps = coming_days(F.col("daily.dt"))
    return filter_usable_replies(parse_replies(read_replies(spark, data_dir))).select(
        "response_id",
        F.size(timestamps).alias("coming_days"),
        F.array_min(timestamps).alias("earliest_dt"),
        F.array_max(timestamps).alias("latest_dt"),
    )


def forecast_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the usable responses into the daily forecast rows that feed a load."""
    daily_df = flatten_forecast(
        filter_usable_replies(parse_replies(read_replies(spark, data_dir)))
    )
    return daily_df.select(
        "response_id", "day_index", *FORECAST_KEY, *TEMPERATURE_COLUMNS
    )


def forecast_dates_in_zone(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Seoul"
) -> DataFrame:
    """Return the ``forecast_date`` that a load in time zone ``zone`` would assign to each future day."""
    daily_df = flatten_forecast(
        filter_usable_replies(parse_replies(read_replies(spark, data_dir))), zone
    )
    return daily_df.select("response_id", "day_index", "dt", "forecast_date")


def ranked_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every history row with its ``recency`` rank within its location and date."""
    return rank_by_recency(read_history(spark, data_dir), FORECAST_KEY, "created_date")


def newest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest history row per key, which a merge keeps unless a newer one arrives."""
    return get_latest_per_key(
        read_history(spark, data_dir), FORECAST_KEY, "created_date"
    )
