"""Intermediate results of the NPS jobs, for debugging published metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import scores
from quayside.functions.basics import safe_divide
from quayside.functions.times import day_of
from quayside.nps.daily import group_by_day, daily_nps
from quayside.nps.queries import read_responses
from quayside.nps.replica import ANSWER_KEY, VERSION, VERSION_TIES
from quayside.operators.merge import anti_join, merge_latest
from quayside.sources.datasets import read_dataset


def response_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the input columns for daily NPS, plus the response ID for traceability."""
    return read_responses(spark, data_dir).select(
        F.col("id").alias("response_id"), "created_at", "score"
    )


def response_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's summary date and arrival date."""
    return read_responses(spark, data_dir).select(
        "id",
        day_of(F.col("created_at")).alias("summary_date"),
        day_of(F.col("received_at")).alias("received_date"),
    )


def response_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response with and without the scale's upper bound."""
    score = F.col("score")
    bounded_class = scores.score_class(score).alias("bounded_class")
    unbounded_class = scores.score_class(score, bounded=False).alias("open_class")
    return read_responses(spark, data_dir).select(
        "id", score, bounded_class, unbounded_class
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses per score, including null and out-of-range scores."""
    return (
        read_responses(spark, data_dir)
        .groupBy("score")
        .agg(F.count("*").alias("responses"))
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response count and the first and last response timestamps for each day."""
    return group_by_day(read_responses(spark, data_dir)).agg(
        F.count("*").alias("responses"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def daily_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promoters and detractors per day. Their difference is the numerator of count-based NPS."""
    score = F.col("score")
    return group_by_day(read_responses(spark, data_dir)).agg(
        F.count_if(scores.is_promoter(score)).alias("promoters"),
        F.count_if(scores.is_detractor(score)).alias("detractors"),
    )


def daily_filled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null ``score``, ``userid`` and ``feedback`` values per day."""
    return group_by_day(read_responses(spark, data_dir)).agg(
        F.count("score").alias("scored"),
        F.count("userid").alias("signed_in"),
        F.count("feedback").alias("commented"),
    )


def daily_vote_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum signed votes per day, giving the numerator of signed-vote NPS."""
    return group_by_day(read_responses(spark, data_dir)).agg(
        F.sum(scores.signed_vote(F.col("score"))).alias("vote_sum")
    )


def daily_scored_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of non-null scores, which is the ratio of the two NPS formulas' denominators."""
    share = safe_divide(F.count("score"), F.count("*"))
    return group_by_day(read_responses(spark, data_dir)).agg(
        share.alias("scored_share")
    )


def daily_nps_by_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily count-based NPS without publishing it."""
    return daily_nps(read_responses(spark, data_dir))


def daily_nps_by_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily signed-vote NPS without validating or publishing it."""
    return group_by_day(read_responses(spark, data_dir)).agg(
        scores.nps_by_sum(F.col("score")).alias("nps")
    )


def pooled_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the replica and source rows before deduplication, with a ``from_source`` flag."""
    source = read_dataset(spark, data_dir, "nps_source").withColumn(
        "from_source", F.lit(True)
    )
    return (
        read_responses(spark, data_dir)
        .withColumn("from_source", F.lit(False))
        .unionByName(source)
    )


def answers_beyond_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replica rows whose ID is no longer in the source, so replication cannot update them."""
    return anti_join(
        read_responses(spark, data_dir),
        read_dataset(spark, data_dir, "nps_source"),
        ANSWER_KEY,
    )


def merged_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the result of merging the source into the replica, without writing anything."""
    source = read_dataset(spark, data_dir, "nps_source")
    return merge_latest(
        read_responses(spark, data_dir), source, ANSWER_KEY, VERSION, VERSION_TIES
    )
