"""Merge incoming rows with a table's existing rows. :mod:`quayside.plans.writes` publishes the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.operators.sequences import (
    sort_into_slices,
    row_number,
    with_window_columns,
)
from quayside.session import checkpoint, release_checkpoints


def semi_join(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the target rows whose key exists in ``source``."""
    return lookup_join(
        target, source.select(*keys).distinct(), keys, "left_semi", null_safe
    )


def anti_join(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the target rows whose key does not exist in ``source``."""
    return lookup_join(
        target, source.select(*keys).distinct(), keys, "left_anti", null_safe
    )


def upsert_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Remove the target rows whose key exists in ``source`` and add all source rows, including duplicate keys.

    As in SQL, a key containing a null never matches, so such rows accumulate unless ``null_safe`` is set.
    """
    return anti_join(target, source, keys, null_safe).unionByName(source)


def latest_first_order(order_by: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Return a descending sort order on ``order_by``, then ``tiebreakers``. A null ``order_by`` counts as latest."""
    return [
        F.col(order_by).desc_nulls_first(),
        *[F.col(name).desc_nulls_last() for name in tiebreakers],
    ]


def rank_by_recency(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tiebreakers: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``recency`` column that numbers each key's rows from 1, ordered by :func:`latest_first_order`."""
    tiebreakers = (
        _get_default_tiebreakers(df, keys, order_by)
        if tiebreakers is None
        else tiebreakers
    )
    # Duplicate rows are interchangeable. A unique ID lets a large group of them spread across slices.
    with_row_id = checkpoint(df.withColumn("_copy", F.monotonically_increasing_id()))
    ordered = sort_into_slices(
        with_row_id, keys, [*latest_first_order(order_by, tiebreakers), "_copy"]
    )
    release_checkpoints(with_row_id)
    return with_window_columns(ordered, keys, recency=row_number()).select(
        *df.columns, "recency"
    )


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tiebreakers: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest row for each key, according to :func:`latest_first_order`.

    ``tiebreakers`` defaults to all other columns, so the result never depends on row order. Spark also applies
    the rank filter before the shuffle, so a hot key shuffles only one row per input partition.
    """
    tiebreakers = (
        _get_default_tiebreakers(df, keys, order_by)
        if tiebreakers is None
        else tiebreakers
    )
    recency = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*latest_first_order(order_by, tiebreakers))
    )
    return (
        df.withColumn("_recency", recency)
        .filter(F.col("_recency") == 1)
        .drop("_recency")
    )


def merge_latest(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tiebreakers: Sequence[str] | None = None,
) -> DataFrame:
    """Union existing and incoming rows and keep the latest per key, preferring incoming rows on ties.

    Unlike an upsert, this discards stale incoming rows and deduplicates keys already in the target.
    """
    tiebreakers = (
        _get_default_tiebreakers(target, keys, order_by)
        if tiebreakers is None
        else tiebreakers
    )
    existing = target.withColumn("_incoming", F.lit(False))
    incoming = batch.withColumn("_incoming", F.lit(True))
    return get_latest_per_key(
        existing.unionByName(incoming), keys, order_by, ["_incoming", *tiebreakers]
    ).drop("_incoming")


def _get_default_tiebreakers(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> list[str]:
    return [name for name in df.columns if name not in (*keys, order_by)]
