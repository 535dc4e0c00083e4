"""Analyze revisions in the append-only forecast history.

``history_df`` has ``location_id``, ``forecast_date``, the three temperature columns and ``created_date`` (the
load timestamp). Rows with a null forecast date or load timestamp cannot be ordered and are ignored.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.forecasts.replies import FORECAST_KEY, TEMPERATURE_COLUMNS
from quayside.functions.times import day_of, timestamp_literal
from quayside.operators.columns import drop_null_rows
from quayside.operators.joins import lookup_join
from quayside.operators.merge import get_latest_per_key
from quayside.operators.sequences import (
    lead_value,
    sort_into_slices,
    lag_ignore_nulls,
    row_number_from_end,
    with_window_columns,
)
from quayside.session import checkpoint

# A regression line fits fewer than three distinct points exactly, so the fit would be meaningless.
_MIN_DISTINCT_FORECASTS = 3


def deduplicate_versions(history_df: DataFrame) -> DataFrame:
    """Deduplicate on location, forecast date and load timestamp, keeping the row with the highest temperatures."""
    key_columns = [*FORECAST_KEY, "created_date"]
    max_temperatures = F.max(F.struct(*TEMPERATURE_COLUMNS)).alias("temperatures")
    return (
        _drop_null_dates(history_df)
        .groupBy(*key_columns)
        .agg(max_temperatures)
        .select(*key_columns, "temperatures.*")
    )


def build_revision_history(history_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per forecast change, valid from its load until the next change.

    The current version has a ``recency`` of 1 and a null ``valid_to``.
    """
    temperatures = F.struct(*TEMPERATURE_COLUMNS)
    sorted_df = sort_into_slices(
        deduplicate_versions(history_df), FORECAST_KEY, ["created_date"]
    )
    changes_df = with_window_columns(
        sorted_df, FORECAST_KEY, before=lag_ignore_nulls(temperatures)
    )
    changes_df = changes_df.filter(~temperatures.eqNullSafe(F.col("before"))).drop(
        "before"
    )
    revisions_df = with_window_columns(
        checkpoint(changes_df),
        FORECAST_KEY,
        valid_to=lead_value("created_date"),
        recency=row_number_from_end(),
    )
    return revisions_df.select(
        *FORECAST_KEY,
        F.col("created_date").alias("valid_from"),
        "valid_to",
        F.col("recency").cast("int"),
        *TEMPERATURE_COLUMNS,
    )


def get_forecasts_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the merged forecast table."""
    versions_df = _drop_null_dates(history_df).filter(
        F.col("created_date") <= timestamp_literal(as_of)
    )
    return get_latest_per_key(
        versions_df, FORECAST_KEY, "created_date", TEMPERATURE_COLUMNS
    )


def get_superseded_forecasts(history_df: DataFrame) -> DataFrame:
    """Return each superseded finite ``day_temp`` with its ``lead_days`` and the ``final_temp`` for its date."""
    finite_df = checkpoint(
        deduplicate_versions(history_df)
        .filter(F.abs("day_temp") < float("inf"))
        .drop("min_temp", "max_temp")
    )
    final_forecasts_df = finite_df.groupBy(*FORECAST_KEY).agg(
        F.max("created_date").alias("final_created"),
        F.max_by("day_temp", "created_date").alias("final_temp"),
    )
    return (
        lookup_join(finite_df, final_forecasts_df, FORECAST_KEY)
        .filter(F.col("created_date") < F.col("final_created"))
        .select(
            "location_id", _lead_days().alias("lead_days"), "day_temp", "final_temp"
        )
    )


def drift_by_lead(history_df: DataFrame) -> DataFrame:
    """Aggregate the absolute drift between superseded and final forecasts by location and ``lead_days``."""
    abs_drift = F.abs(F.col("day_temp") - F.col("final_temp"))
    return (
        get_superseded_forecasts(history_df)
        .groupBy("location_id", "lead_days")
        .agg(
            F.count("*").alias("version_count"),
            F.avg(abs_drift).alias("mean_abs_drift"),
            F.sqrt(F.avg(abs_drift * abs_drift)).alias("rms_drift"),
            F.max(abs_drift).alias("max_abs_drift"),
        )
    )


def fit_corrections(history_df: DataFrame, max_lead_days: int = 7) -> DataFrame:
    """Fit a least-squares linear regression per lead time that predicts the final forecast from an early one.

    A single aggregation computes all coefficients and error metrics. Regressing the forecast *error* on the
    forecast gives an equivalent model and avoids catastrophic cancellation in the residual variance.
    """
    early_temp = F.col("day_temp")
    error = F.col("final_temp") - F.col("day_temp")
    stats_df = (
        get_superseded_forecasts(history_df)
        .filter(F.col("lead_days").between(1, max_lead_days))
        .groupBy("lead_days")
        .agg(
            F.count("*").alias("examples"),
            F.count_distinct(early_temp).alias("distinct_forecasts"),
            F.regr_intercept(error, early_temp).alias("intercept"),
            F.regr_slope(error, early_temp).alias("error_slope"),
            F.avg(error * error).alias("mean_square"),
            F.var_pop(error).alias("variance"),
            F.covar_pop(error, early_temp).alias("covariance"),
        )
    )
    residual_variance = F.col("variance") - F.col("error_slope") * F.col("covariance")
    return stats_df.filter(
        F.col("distinct_forecasts") >= _MIN_DISTINCT_FORECASTS
    ).select(
        "lead_days",
        "examples",
        "intercept",
        (F.col("error_slope") + 1).alias("slope"),
        F.sqrt("mean_square").alias("rmse_before"),
        F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse_after"),
    )


def apply_corrections(forecasts_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Add ``lead_days`` and ``corrected_temp``, falling back to ``day_temp`` for lead times with no fitted model."""
    coefficients_df = corrections_df.select("lead_days", "intercept", "slope")
    corrected_temp = F.coalesce(
        F.col("intercept") + F.col("slope") * F.col("day_temp"), F.col("day_temp")
    )
    joined_df = lookup_join(
        forecasts_df.withColumn("lead_days", _lead_days()),
        coefficients_df,
        ["lead_days"],
        "left",
    )
    return joined_df.withColumn("corrected_temp", corrected_temp).drop(
        "intercept", "slope"
    )


def _drop_null_dates(history_df: DataFrame) -> DataFrame:
    return drop_null_rows(history_df, "forecast_date", "created_date")


def _lead_days() -> Column:
    return F.datediff("forecast_date", day_of(F.col("created_date")))
