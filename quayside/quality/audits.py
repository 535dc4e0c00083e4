"""Data quality audits for loaded tables. Each audit pre-aggregates its input before shuffling."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import day_of
from quayside.operators.columns import drop_null_rows
from quayside.operators.days import trailing_days_window, fill_missing_days
from quayside.operators.joins import lookup_join
from quayside.session import checkpoint
from quayside.sources.tables import create_literal_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count and top value frequency in one scan."""
    columns = df.columns
    aliases = [f"value_{index}" for index in range(len(columns))]
    column_name = F.coalesce(
        *[F.when(F.grouping(alias) == 0, name) for alias, name in zip(aliases, columns)]
    )
    frequencies_df = (
        df.toDF(*aliases)
        .groupingSets([[alias] for alias in aliases], *aliases)
        .agg(column_name.alias("column_name"), F.count("*").alias("rows"))
    )
    frequency = F.col("rows")
    is_not_null = reduce(or_, map(F.isnotnull, aliases))
    # Zero-count placeholders keep every column in the profile when the table is empty.
    placeholders_df = create_literal_df(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name STRING, rows BIGINT",
    )
    return (
        frequencies_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(~is_not_null, frequency)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.max(F.when(is_not_null, frequency).otherwise(0)).alias("top_count"),
        )
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`profile_columns` on each table and union the results, labelled by ``table_name``."""
    profiles = [
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def check_daily_volume(
    feeds: Mapping[str, DataFrame], lookback_days: int = 7, min_ratio: float = 0.5
) -> DataFrame:
    """Check each feed's daily row count against its average over the preceding ``lookback_days``.

    Each feed is a DataFrame with a single timestamp column. A day passes if its count is at least
    ``min_ratio`` times that ``baseline``. A feed's first days have no baseline and always pass.
    """
    date_dfs = [
        drop_null_rows(df).select(
            F.lit(name).alias("feed"), day_of(df[0]).alias("feed_date")
        )
        for name, df in feeds.items()
    ]
    counts_df = (
        reduce(DataFrame.unionByName, date_dfs)
        .groupBy("feed", "feed_date")
        .agg(F.count("*").alias("row_count"))
    )
    window = trailing_days_window("feed_date", ["feed"], lookback_days, nearest=1)
    baseline = F.when(
        F.count("*").over(window) == lookback_days, F.avg("row_count").over(window)
    )
    passed = F.col("baseline").isNull() | (
        F.col("row_count") >= min_ratio * F.col("baseline")
    )
    calendar_df = fill_missing_days(counts_df, "feed_date", ["feed"]).fillna(
        {"row_count": 0}
    )
    return calendar_df.withColumn("baseline", baseline).withColumn("passed", passed)


def reconcile(
    source_df: DataFrame, replica_df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return the keys that differ between a source and its replica, with ``finding`` and ``copy_rows``.

    A key is ``missing`` from the replica, ``deleted`` at the source, ``changed`` if no replica row matches the
    source row, or ``repeated`` if duplicated in the replica. The source retains only recent rows, so a key
    counts as deleted only if its ``timestamp_col`` in the replica is within the source's retention window.
    """
    union_df = source_df.withColumn("_copies", F.lit(0)).unionByName(
        replica_df.withColumn("_copies", F.lit(1))
    )
    versions_df = union_df.groupBy(*source_df.columns).agg(
        (F.min("_copies") == 0).alias("_in_source"), F.sum("_copies").alias("_copies")
    )
    key_stats_df = versions_df.groupBy(*keys).agg(
        F.sum("_copies").alias("copy_rows"),
        F.bool_or("_in_source").alias("_in_source"),
        F.bool_or(F.col("_in_source") & (F.col("_copies") > 0)).alias("_equal"),
        F.max(timestamp_col).alias("_stored_at"),
    )
    in_source = F.col("_in_source")
    replica_count = F.col("copy_rows")
    finding = (
        F.when(replica_count == 0, "missing")
        .when(
            ~in_source
            & (F.col("_stored_at") >= source_df.agg(F.min(timestamp_col)).scalar()),
            "deleted",
        )
        .when(in_source & ~F.col("_equal"), "changed")
        .when(replica_count > 1, "repeated")
    )
    return drop_null_rows(
        key_stats_df.select(*keys, finding.alias("finding"), replica_count), "finding"
    )


def find_invalid_session_keys(
    sessions_df: DataFrame, timestamps_df: DataFrame
) -> DataFrame:
    """Return counts for sessions that lack exactly one channel row and one timestamp row with a non-null ``ts``.

    Plain counts identify the few invalid sessions first, so the expensive distinct counts run only on their rows.
    """
    is_time = F.col("is_time")
    tagged_dfs = sessions_df.withColumn(
        "is_time", F.lit(False)
    ), timestamps_df.withColumn("is_time", F.lit(True))
    union_df = drop_null_rows(
        tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True), "sessionid"
    )
    row_counts = [
        F.count_if(~is_time).alias("channel_rows"),
        F.count_if(is_time).alias("time_rows"),
    ]
    invalid_df = (
        union_df.groupBy("sessionid")
        .agg(*row_counts, F.count("ts").alias("timed_rows"))
        .filter("channel_rows <> 1 OR time_rows <> 1 OR timed_rows <> 1")
    )
    return (
        lookup_join(
            union_df,
            checkpoint(invalid_df.select("sessionid")),
            ["sessionid"],
            "left_semi",
        )
        .groupBy("sessionid")
        .agg(
            *row_counts,
            F.count_distinct("userid").alias("user_count"),
            F.count_distinct("channel").alias("channel_count"),
            F.count_distinct("ts").alias("time_count"),
        )
    )


def find_coverage_gaps(history_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Return each location's date ranges with no ``day_temp``, within the history's overall date range.

    Gaps are computed between consecutive covered dates, so no date spine is needed. A sentinel row on the
    day after the range closes each location's trailing gap.
    """
    day = F.col("forecast_date")
    start, end = (
        F.lit(bound).cast("date")
        for bound in history_df.agg(F.min(day), F.max(day)).first()
    )
    location_ids_df = locations_df.select("location_id")
    covered_df = (
        drop_null_rows(history_df, "forecast_date", "day_temp")
        .select("location_id", day)
        .distinct()
    )
    sentinels_df = drop_null_rows(location_ids_df.withColumn("forecast_date", end + 1))
    gap_start = F.coalesce(
        F.lag(day).over(Window.partitionBy("location_id").orderBy(day)) + 1, start
    )
    return (
        covered_df.join(location_ids_df, "location_id", "left_semi")
        .unionByName(sentinels_df)
        .select("location_id", gap_start.alias("gap_start"), (day - 1).alias("gap_end"))
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("missing_days") > 0)
    )
