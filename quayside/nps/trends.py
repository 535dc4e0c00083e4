"""NPS trends over longer periods, and the effects of late-arriving responses and repeat respondents."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.basics import safe_divide
from quayside.functions.scores import (
    nps_by_counts,
    is_valid_score,
    pooled_nps,
    score_class,
    nps_aggregates,
)
from quayside.functions.times import day_of, period_of, seconds_between
from quayside.nps.daily import group_by_day, filter_dated_responses
from quayside.operators.columns import drop_null_rows
from quayside.operators.days import fill_missing_days
from quayside.operators.sequences import (
    sort_into_slices,
    lag_ignore_nulls,
    with_window_columns,
)
from quayside.sources.tables import create_literal_df

# Delay from the start of a day until its NPS is first published, at 09:00 the next morning.
FIRST_PUBLICATION_DELAY = timedelta(days=1, hours=9)
GRAINS = ("week", "month", "quarter")


def compute_rolling_nps(
    responses: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute ``scored_n`` and pooled ``nps_n`` over the trailing ``n`` days, per calendar day and window size.

    Responses are pre-aggregated by day, then each day's totals are exploded to every date whose window includes it.
    """
    daily = fill_missing_days(
        group_by_day(filter_dated_responses(responses)).agg(
            *nps_aggregates(F.col("score"))
        ),
        "summary_date",
    )
    exploded = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
    )

    def build_rolling_aggregates(days: int) -> list[Column]:
        scored, votes = (
            F.sum(F.when(F.col("age") < days, F.col(name)))
            for name in ("scored", "votes")
        )
        return [
            F.zeroifnull(scored).alias(f"scored_{days}"),
            safe_divide(votes, scored).alias(f"nps_{days}"),
        ]

    return (
        exploded.groupBy(F.date_add("summary_date", "age").alias("summary_date"))
        .agg(
            F.min("age").alias("age"),
            *[expr for days in window_sizes for expr in build_rolling_aggregates(days)],
        )
        .filter(F.col("age") == 0)
        .drop("age")
    )


def rollup_by_period(responses: DataFrame) -> DataFrame:
    """Roll up response count, exact respondent count and NPS by week, month, quarter and overall (``all``)."""
    period_starts = {
        grain: period_of(F.col("created_at"), grain).alias(grain) for grain in GRAINS
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), F.col(grain).alias("period_start"))
        for grain in GRAINS
    ]
    overall = F.struct(
        F.lit("all").alias("grain"), F.lit(None).cast("date").alias("period_start")
    )
    # A zero-count placeholder ensures the overall row exists even when the input is empty.
    placeholder = create_literal_df(
        responses.sparkSession, [("all", 0)], "grain STRING, responses BIGINT"
    )
    return (
        responses.groupBy("userid", *period_starts.values())
        .agg(*nps_aggregates(F.col("score")))
        .select("*", F.inline(F.array(*periods, overall)))
        .filter(F.col("period_start").isNotNull() | (F.col("grain") == "all"))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("responses").alias("responses"),
            F.count_distinct("userid").alias("respondents"),
            pooled_nps().alias("nps"),
        )
    )


def compute_late_restatement(
    responses: DataFrame, publication_delay: timedelta = FIRST_PUBLICATION_DELAY
) -> DataFrame:
    """Compute each day's first-published NPS, final NPS and latest response arrival time."""
    score = F.col("score")
    published_at = day_of(F.col("created_at")).cast("timestamp_ntz") + F.lit(
        publication_delay
    )
    is_on_time = F.col("received_at") < published_at
    return group_by_day(filter_dated_responses(responses)).agg(
        F.count_if(is_on_time).alias("on_time_rows"),
        F.count_if(~is_on_time).alias("late_rows"),
        nps_by_counts(F.when(is_on_time, score)).alias("nps_first"),
        nps_by_counts(score).alias("nps_final"),
        F.max("received_at").alias("settled_at"),
    )


def compute_delay_percentiles(responses: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate weekly percentiles of arrival delay in seconds, with a rank error of 1 / ``accuracy``."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    delay = seconds_between(F.col("created_at"), F.col("received_at"))
    estimates = F.percentile_approx(delay, list(quantiles.values()), accuracy)
    return (
        filter_dated_responses(responses)
        .groupBy(period_of(F.col("created_at"), "week").alias("week_start"))
        .agg(
            F.count("*").alias("responses"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def compute_class_transitions(responses: DataFrame) -> DataFrame:
    """Count NPS class transitions between each user's consecutive valid responses, after deduplication."""
    valid_responses = drop_null_rows(
        responses.select("userid", "created_at", "id", "score")
    ).filter(is_valid_score(F.col("score")))
    sorted_responses = sort_into_slices(
        valid_responses.distinct(), ["userid"], ["created_at", "id", "score"]
    )
    counts = (
        with_window_columns(
            sorted_responses, ["userid"], before=lag_ignore_nulls("score")
        )
        .filter(F.col("before").isNotNull())
        .groupBy(
            score_class(F.col("before")).alias("from_class"),
            score_class(F.col("score")).alias("to_class"),
        )
        .agg(
            F.count("*").alias("moves"), F.count_distinct("userid").alias("user_count")
        )
    )
    return counts.withColumn(
        "share",
        safe_divide(
            F.col("moves"), F.sum("moves").over(Window.partitionBy("from_class"))
        ),
    )
