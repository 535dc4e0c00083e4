"""User acquisition, retention and acquisition cost by channel.

The monthly reports expect spans (see :mod:`quayside.channels.touches`) that do not cross month boundaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType

from quayside.channels.touches import FIRST_TOUCH_COLUMNS, merge_spans
from quayside.functions.basics import safe_divide
from quayside.functions.cells import parse_cell, strip_currency
from quayside.functions.times import period_of
from quayside.operators.columns import with_column_no_pushdown, drop_null_rows
from quayside.operators.joins import lookup_join
from quayside.session import checkpoint


def new_users(spans: DataFrame) -> DataFrame:
    """Count ``new_users`` by the ``month_start`` and ``channel`` of each user's first touch."""
    first_touches = (
        spans.groupBy("userid")
        .agg(F.min(F.struct(*FIRST_TOUCH_COLUMNS)).alias("first"))
        .select("first.*")
    )
    channel = F.col("first_channel").alias("channel")
    return first_touches.groupBy(_month_start(), channel).agg(
        F.count("*").alias("new_users")
    )


def monthly_users(spans: DataFrame) -> DataFrame:
    """Return exact session, active user and new user counts per month and channel. A null channel is the total."""
    spans = checkpoint(spans.select(_month_start(), "userid", *FIRST_TOUCH_COLUMNS))
    group_keys = ["month_start", "channel"]
    grouping_sets = [group_keys, ["month_start"]]
    activity = (
        spans.withColumnRenamed("first_channel", "channel")
        .groupingSets(grouping_sets, *group_keys)
        .agg(
            F.count_distinct("first_sessionid").alias("session_count"),
            F.count_distinct("userid").alias("active_users"),
        )
    )
    new_user_counts = (
        new_users(spans)
        .groupingSets(grouping_sets, *group_keys)
        .agg(F.sum("new_users").alias("new_users"))
    )
    return lookup_join(
        activity, new_user_counts, group_keys, "left", null_safe=True
    ).fillna({"new_users": 0})


def cohort_retention(spans: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month and channel of each user's first touch."""
    active_months = merge_spans(spans, ["userid", _month_start()])
    # Partitions of both windows are small: at most one row per calendar month.
    first_touch = F.min(F.struct(*FIRST_TOUCH_COLUMNS)).over(
        Window.partitionBy("userid")
    )
    cohort_window = Window.partitionBy("cohort_month", "first_channel")
    cohort_month = period_of(F.col("first.first_ts"), "month")
    activity = (
        active_months.withColumn("first", first_touch)
        .groupBy(
            cohort_month.alias("cohort_month"),
            F.col("first.first_channel").alias("first_channel"),
            F.months_between("month_start", cohort_month)
            .cast("int")
            .alias("months_since"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    cohort_users = F.max("active_users").over(cohort_window)
    return activity.select(
        "cohort_month",
        "first_channel",
        "months_since",
        cohort_users.alias("cohort_users"),
        "active_users",
        safe_divide(F.col("active_users"), cohort_users).alias("retention"),
    )


def parse_spend_entries(tabs: DataFrame, tab_name: str = "spend") -> DataFrame:
    """Parse ``spend_date``, ``channel`` and ``cost`` from columns 1, 2 and 4 of the spend tabs.

    Title, header and total rows are dropped because they lack a valid date or cost.
    """
    raw_date, channel, raw_cost = (
        strip_currency(F.get("cells", index)) for index in (0, 1, 3)
    )
    entry = F.struct(
        parse_cell(raw_date, DateType()).alias("spend_date"),
        F.coalesce(channel, F.lit("")).alias("channel"),
        parse_cell(raw_cost, DoubleType()).alias("cost"),
    )
    rows = tabs.filter(F.col("tab") == tab_name).select(
        F.explode("grid").alias("cells")
    )
    return drop_null_rows(
        with_column_no_pushdown(rows, "entry", entry).select("entry.*")
    )


def cost_per_new_user(spend: DataFrame, spans: DataFrame) -> DataFrame:
    """Return spend, new users and cost per new user for each month and channel."""
    costs = spend.select(
        period_of(F.col("spend_date"), "month").alias("month_start"), "channel", "cost"
    )
    totals = (
        costs.unionByName(new_users(spans), allowMissingColumns=True)
        .groupBy("month_start", "channel")
        .agg(
            F.zeroifnull(F.sum("cost")).alias("spend"),
            F.zeroifnull(F.sum("new_users")).alias("new_users"),
        )
    )
    return totals.withColumn(
        "cost_per_new_user", safe_divide(F.col("spend"), F.col("new_users"))
    )


def _month_start() -> Column:
    return period_of(F.col("first_ts"), "month").alias("month_start")
