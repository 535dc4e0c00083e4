"""Distinguish real NPS changes from sampling noise. Both methods need only a few aggregates per period."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.functions.basics import safe_divide
from quayside.functions.scores import is_detractor, is_promoter, nps_by_counts, vote
from quayside.functions.times import period_of
from quayside.nps.daily import group_by_day
from quayside.operators.columns import drop_null_rows

# Residual variance below this threshold is treated as floating-point error on a perfect fit.
_PERFECT_FIT_TOLERANCE = 1e-18


def compute_bootstrap_interval(
    responses: DataFrame, num_resamples: int = 10_000, seed: int = 0
) -> DataFrame:
    """Compute weekly NPS with a 95% bootstrap confidence interval, ``nps_low`` to ``nps_high``.

    A vote has three possible values, so resampling a week with replacement is equivalent to one multinomial
    draw from its three counts, and no rows are copied. The draws are seeded by those counts for reproducibility.
    """

    @F.pandas_udf("array<double>")
    def bootstrap_bounds(
        promoters: pd.Series, detractors: pd.Series, scored: pd.Series
    ) -> pd.Series:
        intervals = []
        for n_promoters, n_detractors, n in zip(
            promoters, detractors, scored, strict=True
        ):
            probs = (
                np.array([n_promoters, n_detractors, n - n_promoters - n_detractors])
                / n
            )
            draws = np.random.default_rng(
                [seed, n_promoters, n_detractors, n]
            ).multinomial(n, probs, num_resamples)
            intervals.append(
                np.quantile((draws[:, 0] - draws[:, 1]) / n, [0.025, 0.975])
            )
        return pd.Series(intervals)

    score = F.col("score")
    weekly_nps = (
        drop_null_rows(responses, "created_at", "score")
        .groupBy(period_of(F.col("created_at"), "week").alias("week_start"))
        .agg(
            F.count("*").alias("scored"),
            nps_by_counts(score).alias("nps"),
            F.count_if(is_promoter(score)).alias("promoters"),
            F.count_if(is_detractor(score)).alias("detractors"),
        )
        .withColumn("bounds", bootstrap_bounds("promoters", "detractors", "scored"))
    )
    low = F.least(F.col("bounds")[0], "nps")
    high = F.greatest(F.col("bounds")[1], "nps")
    return weekly_nps.select(
        "week_start", "scored", "nps", low.alias("nps_low"), high.alias("nps_high")
    )


def flag_anomalous_days(responses: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Flag days whose NPS is more than ``z_threshold`` standard errors from ``expected_nps``.

    The expected value is a least-squares fit over all votes, with one intercept per weekday and a shared linear
    trend. Centring date and NPS within each weekday eliminates the intercepts and reduces the slope to a
    ratio of two sums. The windows run after the first aggregation, on one row per calendar day.
    """
    vote_value = vote(F.col("score"))
    scored = F.col("scored")
    nps = F.col("nps")
    expected = F.col("expected_nps")
    by_weekday = Window.partitionBy(F.weekday("summary_date"))
    all_days = Window.partitionBy()

    def weighted_mean(value: Column, window: WindowSpec) -> Column:
        return safe_divide(
            F.sum(scored * value).over(window), F.sum(scored).over(window)
        )

    epoch_day = F.unix_date("summary_date")
    offset = F.col("offset")
    level = F.col("level")
    slope = F.zeroifnull(
        safe_divide(
            weighted_mean(offset * (nps - level), all_days),
            weighted_mean(offset * offset, all_days),
        )
    )
    variance = weighted_mean(F.col("spread") + (nps - expected) ** 2, all_days)
    is_anomaly = (variance > _PERFECT_FIT_TOLERANCE) & (
        F.abs(nps - expected) > z_threshold * F.sqrt(variance / scored)
    )
    return (
        group_by_day(drop_null_rows(responses, "created_at", "score"))
        .agg(
            F.count("*").alias("scored"),
            F.avg(vote_value).alias("nps"),
            F.var_pop(vote_value).alias("spread"),
        )
        .withColumns(
            {
                "offset": epoch_day - weighted_mean(epoch_day, by_weekday),
                "level": weighted_mean(nps, by_weekday),
            }
        )
        .withColumn("expected_nps", level + slope * offset)
        .select(
            "summary_date", "scored", "nps", "expected_nps", is_anomaly.alias("unusual")
        )
    )
