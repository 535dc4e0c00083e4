"""Run the NPS jobs and reports on a directory of input tables. Jobs write to a new workspace."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.channels.queries import read_sessions
from quayside.channels.touches import touches
from quayside.nps import by_channel, daily, noise, risk, trends
from quayside.plans.summaries import build_summaries, build_check_report
from quayside.plans.writes import merge_newest
from quayside.sources.datasets import read_dataset
from quayside.sources.tables import scan_table
from quayside.workspace import Workspace

# Minimum input row count for a newly launched survey.
SMALL_SURVEY_MIN_RESPONSES = 1000


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "nps_responses")


def daily_nps_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily NPS into a copy of the existing summary table and return the result."""
    target = Workspace.create(spark).copy_of(
        read_dataset(spark, data_dir, "nps_summary_old"), "nps_summary"
    )
    daily.publish_daily_nps(read_responses(spark, data_dir), target)
    return scan_table(spark, target)


def daily_nps_checked(
    spark: SparkSession, data_dir: str, min_responses: int = SMALL_SURVEY_MIN_RESPONSES
) -> DataFrame:
    """Return a copy of the existing summary table, updated with signed-vote NPS if the checks pass."""
    target = Workspace.create(spark).copy_of(
        read_dataset(spark, data_dir, "nps_summary_old"), "nps_summary"
    )
    spec = daily.build_checked_nps_spec(target, min_responses)
    build_summaries(spark, [spec], responses=read_responses(spark, data_dir))
    return scan_table(spark, target)


def nps_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the summary's data quality check results for the ``standard`` and ``small`` profiles."""

    def build_report(profile: str, min_responses: int) -> DataFrame:
        spec = daily.build_checked_nps_spec("nps_summary", min_responses)
        check_results = build_check_report(
            spark, spec, responses=read_responses(spark, data_dir)
        )
        return check_results.select(F.lit(profile).alias("profile"), "*")

    return build_report("standard", daily.MIN_RESPONSES).unionByName(
        build_report("small", SMALL_SURVEY_MIN_RESPONSES)
    )


def nps_formula_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the count-based and signed-vote formulas for daily NPS."""
    return daily.compare_nps_formulas(read_responses(spark, data_dir))


def nps_rolling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 28-day NPS for every calendar day."""
    return trends.compute_rolling_nps(read_responses(spark, data_dir))


def nps_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up NPS and respondent counts by week, month, quarter and overall."""
    return trends.rollup_by_period(read_responses(spark, data_dir))


def nps_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving responses changed each day's NPS after it was first published."""
    return trends.compute_late_restatement(read_responses(spark, data_dir))


def nps_class_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat respondents' transitions between detractor, passive and promoter."""
    return trends.compute_class_transitions(read_responses(spark, data_dir))


def approx_response_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of response arrival delay, for sizing the refresh lookback window."""
    return trends.compute_delay_percentiles(read_responses(spark, data_dir))


def nps_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly NPS with a 95% bootstrap confidence interval."""
    return noise.compute_bootstrap_interval(read_responses(spark, data_dir))


def nps_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily NPS with the value predicted from trend and weekday, and flag anomalies."""
    return noise.flag_anomalous_days(read_responses(spark, data_dir))


def nps_by_preceding_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly NPS per channel, attributing each response to the preceding session."""
    return by_channel.nps_by_last_touch(
        touches(*read_sessions(spark, data_dir)), read_responses(spark, data_dir)
    )


def detractor_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Predict each user's detractor risk using only data from before ``cutoff``."""
    sessions, session_times = read_sessions(spark, data_dir)
    model_table = Workspace.create(spark).table("detractor_model")
    return risk.train_and_evaluate(
        sessions, session_times, read_responses(spark, data_dir), cutoff, model_table
    )
