"""Daily NPS aggregation and the jobs that publish it."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quayside.functions import scores
from quayside.functions.times import day_of
from quayside.plans.checks import min_rows_check
from quayside.plans.summaries import SummarySpec
from quayside.plans.writes import upsert

SUMMARY_KEY = ["summary_date"]

# Data quality thresholds: minimum rows in the survey table and minimum days in its summary.
MIN_RESPONSES = 150_000
MIN_DAYS = 12

SIGNED_NPS_SQL = (
    f"sum(CASE WHEN score >= {scores.MIN_PROMOTER_SCORE} THEN 1 WHEN score <= {scores.MAX_DETRACTOR_SCORE} THEN -1 END)"
    " / count(*)"
)


def group_by_day(responses: DataFrame) -> GroupedData:
    """Group by ``summary_date``. Undated responses form one null group; days without rows are omitted."""
    return responses.groupBy(day_of(F.col("created_at")).alias("summary_date"))


def filter_dated_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("created_at").isNotNull())


def daily_nps(responses: DataFrame) -> DataFrame:
    """Compute the ``responses`` count and ``nps`` for each day."""
    return group_by_day(responses).agg(
        F.count("*").alias("responses"),
        scores.nps_by_counts(F.col("score")).alias("nps"),
    )


def publish_daily_nps(responses: DataFrame, target: str) -> None:
    """Recompute NPS for all days, including late-arriving responses, and upsert it by date."""
    upsert(daily_nps(responses).select(*SUMMARY_KEY, "nps"), target, SUMMARY_KEY)


def build_checked_nps_spec(
    target: str, min_responses: int = MIN_RESPONSES, min_days: int = MIN_DAYS
) -> SummarySpec:
    """Build a spec for daily signed-vote NPS over ``{responses}``, published only if both row count checks pass."""
    return SummarySpec(
        target=target,
        keys=SUMMARY_KEY,
        query=f"SELECT CAST(created_at AS DATE) AS summary_date, {SIGNED_NPS_SQL} AS nps FROM {{responses}} GROUP BY 1",
        input_checks=[min_rows_check("responses", min_responses)],
        output_checks=[min_rows_check("stage", min_days)],
    )


def compare_nps_formulas(responses: DataFrame) -> DataFrame:
    """Compute daily NPS with both formulas, along with the counts that explain any differences."""
    score = F.col("score")
    return group_by_day(responses).agg(
        F.count("*").alias("responses"),
        F.count(score).alias("scored"),
        F.count_if(scores.is_promoter(score)).alias("promoters"),
        F.count_if(scores.is_detractor(score)).alias("detractors"),
        F.count_if(~scores.is_valid_score(score)).alias("out_of_range"),
        F.sum(scores.signed_vote(score)).alias("vote_sum"),
        scores.nps_by_counts(score).alias("nps_by_counts"),
        scores.nps_by_sum(score).alias("nps_by_sum"),
    )
