"""Predict the gender label of an unseen name from its suffixes.

The model is a table that holds, for each suffix of up to five characters, the number of names with that suffix
and how many of them are labelled F. Prediction starts at the last character and moves to longer suffixes,
smoothing each estimate towards that of the next shorter suffix. Training is one aggregation and prediction is
one join, so neither the names nor the model need to fit in memory.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.names.lists import parse_valid_lines, normalise_lines
from quayside.operators.joins import lookup_join
from quayside.plans.writes import overwrite_table
from quayside.session import checkpoint

log = logging.getLogger(__name__)

MAX_SUFFIX_LENGTH = 5
# Smoothing pseudo-count: the shorter suffix's estimate is weighted as this many names with the longer suffix.
BACKOFF_WEIGHT = 8.0
NUM_FOLDS = 5


def build_labelled_names(files_df: DataFrame) -> DataFrame:
    """Return each ``name`` across all downloads with its majority gender as ``label``. Ties resolve to F."""
    female_margin = F.sum(F.when(F.col("gender") == "F", 1).otherwise(-1))
    return (
        normalise_lines(parse_valid_lines(files_df))
        .groupBy("name")
        .agg(F.when(female_margin >= 0, "F").otherwise("M").alias("label"))
    )


def fit_suffix_model(names_df: DataFrame) -> DataFrame:
    """Fit the model by counting total ``names`` and ``female_names`` for each suffix (``ending``)."""
    return (
        _explode_suffixes(names_df)
        .groupBy("ending")
        .agg(
            F.count("*").alias("names"),
            F.count_if(F.col("label") == "F").alias("female_names"),
        )
    )


def predict_gender(names_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``p_female`` and ``predicted`` to each distinct row. ``name`` must already be trimmed and lowercase."""
    lengths = range(1, MAX_SUFFIX_LENGTH + 1)
    count_exprs = [
        F.coalesce(
            F.max(F.when(F.length("ending") == length, F.col(column))), F.lit(0)
        ).alias(f"{column}_{length}")
        for length in lengths
        for column in ("names", "female_names")
    ]
    suffix_counts_df = (
        lookup_join(_explode_suffixes(names_df), model, ["ending"], "left")
        .groupBy(*names_df.columns)
        .agg(*count_exprs)
    )

    p_female = F.lit(0.5)
    for length in lengths:
        female_count = F.col(f"female_names_{length}")
        total_count = F.col(f"names_{length}")
        p_female = (female_count + BACKOFF_WEIGHT * p_female) / (
            total_count + BACKOFF_WEIGHT
        )
    predicted = F.when(p_female >= 0.5, "F").otherwise("M")
    return suffix_counts_df.select(
        *names_df.columns, p_female.alias("p_female"), predicted.alias("predicted")
    )


def train_and_evaluate(files_df: DataFrame, model_table: str) -> DataFrame:
    """Train on 80% of the names and return predictions for the holdout set.

    The split is based on a checksum of the name, so it is stable as the lists grow. The model is written to
    ``model_table`` and the holdout accuracy to ``<model_table>_quality``.
    """
    names_df = checkpoint(build_labelled_names(files_df))
    is_holdout = F.pmod(F.crc32("name"), F.lit(NUM_FOLDS)) == 0
    predictions_df = predict_gender(
        names_df.filter(is_holdout),
        overwrite_table(fit_suffix_model(names_df.filter(~is_holdout)), model_table),
    )

    accuracy = F.avg((F.col("predicted") == F.col("label")).cast("int")).alias(
        "accuracy"
    )
    metrics_df = overwrite_table(
        predictions_df.agg(F.count("*").alias("held_out_names"), accuracy),
        f"{model_table}_quality",
    )
    log.info("Trained %s: %s", model_table, metrics_df.first())
    return predictions_df


def _explode_suffixes(names_df: DataFrame) -> DataFrame:
    """Explode each name into one row per suffix (``ending``). Empty or null names keep one row with a null suffix."""
    suffixes = F.array(
        *[F.right("name", F.lit(length)) for length in range(1, MAX_SUFFIX_LENGTH + 1)]
    )
    return names_df.withColumn(
        "ending", F.explode_outer(F.slice(suffixes, 1, F.length("name")))
    )
