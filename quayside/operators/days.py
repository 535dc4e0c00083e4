"""Daily time series operators. Aggregate to one row per day first, so the date range bounds the data size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.session import checkpoint


def fill_missing_days(
    df: DataFrame, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a row of nulls for each missing date between the first and last date of each series."""
    df = checkpoint(df)
    date_ranges = df.groupBy(*keys).agg(
        F.sequence(F.min(F.unix_date(date_col)), F.max(F.unix_date(date_col))).alias(
            date_col
        )
    )
    date_spine = date_ranges.withColumn(date_col, F.explode(date_col)).withColumn(
        date_col, F.date_from_unix_date(date_col)
    )
    return date_spine.join(df, [*keys, date_col], "left")


def trailing_days_window(
    date_col: str, keys: Sequence[Column | str], lookback: int, nearest: int = 0
) -> WindowSpec:
    """Build a range window from ``lookback`` to ``nearest`` calendar days before the current row, inclusive."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-lookback, -nearest)
    )
