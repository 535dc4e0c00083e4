"""Predict the probability that each user's next response has a detractor score.

Uses an empirical Bayes (beta-binomial) model. A user's prior is the mean detractor rate of their channels,
weighted by touch count, and is updated with the user's own past responses. The prior strength is
estimated from how consistently repeat respondents answer.
"""

import logging
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.channels.touches import spans_with_touch_counts
from quayside.functions.basics import safe_divide
from quayside.functions.scores import is_detractor
from quayside.functions.times import timestamp_literal
from quayside.operators.columns import drop_null_rows
from quayside.operators.joins import lookup_join
from quayside.plans.writes import overwrite_table
from quayside.session import checkpoint
from quayside.sources.tables import create_literal_df

log = logging.getLogger(__name__)

# Pseudo-count, in users, for smoothing each channel's rate towards the overall rate.
CHANNEL_PRIOR_USERS = 200
# Minimum and maximum prior strength, as a pseudo-count of the user's own responses.
PRIOR_ANSWERS_BOUNDS = (0.5, 20.0)


def build_user_features(
    sessions: DataFrame,
    session_times: DataFrame,
    responses: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Compute touch ``share`` per user and channel, plus per-user totals, from data before ``cutoff``."""
    touch_count = F.sum("touch_count").alias("touch_count")
    spans = spans_with_touch_counts(
        sessions, session_times.filter(F.col("ts") < timestamp_literal(cutoff))
    )
    channel_touches = spans.groupBy("userid", "channel").agg(touch_count)
    response_counts = _count_responses_by_user(
        responses.filter(F.col("created_at") < timestamp_literal(cutoff))
    )
    user_totals = (
        channel_touches.groupBy("userid")
        .agg(touch_count)
        .join(response_counts, "userid", "left")
        .fillna(0)
    )
    joined = lookup_join(
        channel_touches.withColumnRenamed("touch_count", "through_channel"),
        user_totals,
        ["userid"],
    )
    return joined.withColumn(
        "share", F.col("through_channel") / F.col("touch_count")
    ).drop("through_channel")


def fit_risk_model(features: DataFrame) -> DataFrame:
    """Fit a detractor ``rate`` per ``channel``, plus a null-channel row holding the overall rate.

    ``prior_answers`` is the same in all rows. Users are weighted equally so that a shared account with
    many responses does not dominate the rates.
    """
    share = F.col("share")
    n_responses = F.col("answers")
    n_detractors = F.col("detractions")
    respondents = features.filter(n_responses > 0)
    detractor_weight = F.sum(share * n_detractors / n_responses)
    total_weight = F.sum(share)

    # Two responses from the same user disagree with probability 2p(1 - p) * k / (k + 1), for prior strength k.
    user_disagreement = safe_divide(
        2.0 * n_detractors * (n_responses - n_detractors),
        n_responses * (n_responses - 1.0),
    )
    overall_rate, disagreement = respondents.agg(
        F.round(F.coalesce(safe_divide(detractor_weight, total_weight), F.lit(0.5)), 9),
        F.round(
            safe_divide(
                F.sum(share * user_disagreement), F.sum(F.when(n_responses > 1, share))
            ),
            9,
        ),
    ).first()
    lower, upper = PRIOR_ANSWERS_BOUNDS
    excess_agreement = 2 * overall_rate * (1 - overall_rate) - (disagreement or 0)
    prior_strength = (
        min(max((disagreement or 0) / excess_agreement, lower), upper)
        if excess_agreement > 0
        else upper
    )

    rate = F.round(
        (detractor_weight + CHANNEL_PRIOR_USERS * overall_rate)
        / (total_weight + CHANNEL_PRIOR_USERS),
        9,
    )
    fallback = create_literal_df(
        features.sparkSession, [(None, overall_rate)], "channel STRING, rate DOUBLE"
    )
    rates = respondents.groupBy("channel").agg(rate.alias("rate")).unionByName(fallback)
    return rates.withColumn("prior_answers", F.lit(prior_strength))


def predict_risk(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return each user's ``touch_count`` and predicted ``risk``. Unseen channels fall back to the overall rate."""
    overall = model.filter(F.col("channel").isNull()).first()
    prior = F.sum(F.col("share") * F.coalesce("rate", F.lit(overall.rate)))
    risk = (F.col("detractions") + overall.prior_answers * prior) / (
        F.col("answers") + overall.prior_answers
    )
    return (
        lookup_join(features, model, ["channel"], "left")
        .groupBy("userid", "touch_count", "answers", "detractions")
        .agg(F.round(risk, 12).alias("risk"))
        .select("userid", "touch_count", "risk")
    )


def evaluate_risk_model(
    predictions: DataFrame, holdout_responses: DataFrame
) -> DataFrame:
    """Return the scored users' holdout response count (``answers``) and ROC AUC, null unless both classes occur."""
    n_detractors = F.col("detractions")
    n_responses = F.col("answers")
    eval_df = checkpoint(
        predictions.join(_count_responses_by_user(holdout_responses), "userid")
    )
    total, positives = eval_df.agg(
        F.zeroifnull(F.sum(n_responses)), F.zeroifnull(F.sum(n_detractors))
    ).first()
    auc = None
    if 0 < positives < total:
        weighted_labels = F.stack(
            F.lit(2), F.lit(1.0), n_detractors, F.lit(0.0), n_responses - n_detractors
        )
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="risk", weightCol="weight", numBins=0
        )
        auc = evaluator.evaluate(
            eval_df.select("risk", weighted_labels.alias("label", "weight"))
        )
    return create_literal_df(
        predictions.sparkSession,
        [(total, auc)],
        "answers BIGINT, area_under_roc DOUBLE",
    )


def train_and_evaluate(
    sessions: DataFrame,
    session_times: DataFrame,
    responses: DataFrame,
    cutoff: datetime,
    model_table: str,
) -> DataFrame:
    """Train on data before ``cutoff`` and return the predicted risk of every user seen by then.

    Writes the model to ``model_table`` and its metrics on later responses to ``<model_table>_quality``.
    """
    features = checkpoint(
        build_user_features(sessions, session_times, responses, cutoff)
    )
    predictions = predict_risk(
        features, overwrite_table(fit_risk_model(features), model_table)
    )
    holdout_responses = responses.filter(
        F.col("created_at") >= timestamp_literal(cutoff)
    )
    metrics = overwrite_table(
        evaluate_risk_model(predictions, holdout_responses), f"{model_table}_quality"
    )
    log.info("Trained %s: %s", model_table, metrics.first())
    return predictions


def _count_responses_by_user(responses: DataFrame) -> DataFrame:
    distinct_responses = drop_null_rows(
        responses.select("id", "userid", "created_at", "score")
    ).distinct()
    return distinct_responses.groupBy("userid").agg(
        F.count("*").alias("answers"),
        F.count_if(is_detractor(F.col("score"))).alias("detractions"),
    )
