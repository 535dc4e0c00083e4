"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.columns import drop_null_rows

# Maximum number of 64-bit words in a bitmap filter, regardless of the size of the lookup table.
_SIEVE_WORDS = 1 << 20

# Approximate number of rows per salt bucket, and the maximum number of keys to salt (most frequent first).
_ROWS_PER_SALT_BUCKET = 64
_MAX_HOT_KEYS = 100_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` aggregated by ``keys``, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle.
    A plain equi-join would reuse the aggregate's partitioning and leave a hot key in one task. Null-safe
    equality hashes the keys differently, which forces a separate shuffle of the lookup. Spark still
    broadcasts the lookup instead if runtime statistics show that it is small.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A key containing a null never matches unless
    ``null_safe`` is set. The result has the columns of ``rows``, followed by the non-key columns of ``lookup``.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    if not null_safe:
        lookup = drop_null_rows(lookup, *keys)
        rows = drop_null_rows(rows, *keys) if how in ("inner", "left_semi") else rows
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    thin_copies: bool = False,
) -> DataFrame:
    """Run an ``inner``, ``left`` or ``right`` equi-join, salting hot keys to balance output rows across tasks.

    AQE detects skew by input bytes, so it misses a key with ten thousand rows on each side, which produces
    a hundred million. Here a hot key's ``right`` rows are hashed into small salt buckets and its ``left`` rows
    are replicated to each, so that input size tracks output size. Key frequencies are estimated from a hash-based
    sample; the estimate affects only partitioning, never which rows match. Duplicate rows share a bucket.

    Callers that deduplicate the result can set ``thin_copies``. This deduplicates ``left`` for hot keys only,
    before the join multiplies those rows, and avoids that shuffle for all other rows.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    row_hash = F.xxhash64(*right.columns)
    sample_counts = (
        drop_null_rows(right, *keys)
        .filter(row_hash % (_ROWS_PER_SALT_BUCKET // 4) == 0)
        .groupBy(key_hash)
        .count()
    )
    hot_keys = (
        sample_counts.filter("count >= 8")
        .orderBy(F.desc("count"), "_key")
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(hot_keys.selectExpr("_key", "count DIV 4 AS _parts"))

    def with_bucket_count(rows: DataFrame) -> DataFrame:
        return (
            rows.select("*", key_hash)
            .join(hot_keys, "_key", "left")
            .drop("_key")
            .fillna({"_parts": 1})
        )

    left_with_counts = with_bucket_count(left)
    if thin_copies:
        left_with_counts = left_with_counts.filter("_parts = 1").unionByName(
            left_with_counts.filter("_parts > 1").distinct()
        )
    salted_left = left_with_counts.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    )
    salted_right = with_bucket_count(right).withColumn(
        "_part", F.pmod(F.shiftright(row_hash, 8), "_parts")
    )
    joined = salted_left.join(
        salted_right.withColumnRenamed("_parts", "_met").hint("merge"),
        [*keys, "_part"],
        how,
    )
    if how == "left":
        # A hot key always has matches, so drop the unmatched rows produced by its empty salt buckets.
        joined = joined.filter("_parts = 1 OR _met IS NOT NULL")
    return joined.drop("_part", "_parts", "_met")


def bitmap_filtered_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup_join` with a pre-filter, to reduce the shuffle when ``rows`` is wide and few rows match.

    A fixed-size bitmap of the lookup's key hashes is broadcast as a filter. Only rows that pass it
    take part in the exact join. Both inputs are read more than once.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_SIEVE_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        lookup.groupBy(word_index.alias("_sieve_word")).agg(
            F.bit_or(bit_mask).alias("_sieve_bits")
        )
    )
    might_match = (word_index == F.col("_sieve_word")) & (
        F.col("_sieve_bits").bitwiseAND(bit_mask) != 0
    )
    joined = lookup_join(
        rows.join(bitmap, might_match, "left_semi"), lookup, [key], how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        rows.join(bitmap, might_match, "left_anti"), allowMissingColumns=True
    )
