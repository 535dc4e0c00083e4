"""Net Promoter Score (NPS) categories and the two formulas in use.

Both formulas return a fraction from -1 to 1. They differ in how they handle null scores, scores above 10 and
groups that contain only passives.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.basics import safe_divide

# Bounds of the survey scale and the category thresholds.
MIN_SCORE = 0
MAX_DETRACTOR_SCORE = 6
MIN_PROMOTER_SCORE = 9
MAX_SCORE = 10


def is_valid_score(score: Column) -> Column:
    return score.between(MIN_SCORE, MAX_SCORE)


def is_promoter(score: Column, bounded: bool = True) -> Column:
    """Return whether the score is 9 or 10. If ``bounded`` is false, higher scores also count."""
    return (
        score.between(MIN_PROMOTER_SCORE, MAX_SCORE)
        if bounded
        else score >= MIN_PROMOTER_SCORE
    )


def is_detractor(score: Column) -> Column:
    """Return whether the score is 6 or less, including negative scores."""
    return score <= MAX_DETRACTOR_SCORE


def score_class(score: Column, bounded: bool = True) -> Column:
    """Classify as ``promoter``, ``detractor``, ``passive`` or, if ``bounded``, ``out_of_range`` above 10; keep nulls."""
    return (
        F.when(is_promoter(score, bounded), "promoter")
        .when(is_detractor(score), "detractor")
        .when(score < MIN_PROMOTER_SCORE, "passive")
        .when(score.isNotNull(), "out_of_range")
    )


def vote(score: Column) -> Column:
    """Return +1 for 9 or 10, -1 for a detractor, 0 for any other score and null for a null score."""
    return (
        F.when(is_promoter(score), 1)
        .when(is_detractor(score), -1)
        .when(score.isNotNull(), 0)
    )


def signed_vote(score: Column) -> Column:
    """Return +1 for 9 or higher, -1 for a detractor and null otherwise."""
    return F.when(is_promoter(score, bounded=False), 1).when(is_detractor(score), -1)


def nps_by_counts(score: Column) -> Column:
    """Aggregate NPS as (promoters - detractors) / count of non-null scores; null if all scores are null."""
    return F.avg(vote(score))


def nps_by_sum(score: Column) -> Column:
    """Aggregate NPS as sum of signed votes / row count; null if there are no promoters or detractors."""
    return safe_divide(F.sum(signed_vote(score)), F.count("*"))


def nps_aggregates(score: Column) -> list[Column]:
    """Return the ``responses``, ``scored`` and ``votes`` aggregates, which unlike NPS are additive across groups."""
    return [
        F.count("*").alias("responses"),
        F.count(score).alias("scored"),
        F.sum(vote(score)).alias("votes"),
    ]


def pooled_nps() -> Column:
    """Roll up rows of :func:`nps_aggregates` into the :func:`nps_by_counts` of their underlying responses."""
    return safe_divide(F.sum("votes"), F.sum("scored"))
