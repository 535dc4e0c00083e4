"""Cluster users by channel mix.

Runs k-means on ``(profile, channel, share)`` rows. Clusters are initialised from each user's most frequent
channel, so results are deterministic and never worse than that baseline. MLlib's k-means does not accept
initial centroids and needs an in-memory vocabulary of channels, which are free text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.columns import drop_null_rows
from quayside.operators.joins import lookup_join
from quayside.plans.writes import overwrite_table
from quayside.session import checkpoint, materialised, release_checkpoints

# Reassign a profile only if the improvement exceeds floating-point error, which guarantees convergence.
_DISTANCE_TOLERANCE = 1e-12


def channel_shares(sessions: DataFrame) -> DataFrame:
    """Compute user profiles: each ``channel``'s ``share`` of the user's ``row_count`` distinct session rows."""
    counts = drop_null_rows(sessions).distinct().groupBy("userid", "channel").count()
    totals = counts.groupBy("userid").agg(F.sum("count").alias("row_count"))
    share = F.col("count") / F.col("row_count")
    return lookup_join(counts, totals, ["userid"]).select(
        "userid", "row_count", "channel", share.alias("share")
    )


@materialised
def segment_users(
    sessions: DataFrame,
    centroids_table: str,
    num_segments: int = 5,
    convergence_threshold: float = 0,
) -> DataFrame:
    """Assign each user a ``segment`` and the Euclidean ``distance`` from their profile to its centroid.

    Iteration stops when the fraction of users with a closer centroid is at most ``convergence_threshold``. The
    centroids, which are the exact means of their users' profiles, are stored as ``(segment, channel, mean_share)``.
    """
    shares = checkpoint(channel_shares(sessions))
    user_profiles = checkpoint(_build_user_profiles(shares))
    # Most users share a profile with many others, so iterate over distinct profiles weighted by user count.
    distinct_profiles = user_profiles.groupBy("profile", "commonest").agg(
        F.min("userid").alias("userid"), F.count("*").alias("users")
    )
    assignments = lookup_join(
        shares,
        distinct_profiles.withColumn(
            "segment", _initial_segment(user_profiles, num_segments)
        ),
        ["userid"],
    )
    assignments = points = checkpoint(
        assignments.select("profile", "users", "channel", "share", "segment")
    )

    previous_checkpoints = ()
    while True:
        centroids = checkpoint(_compute_centroids(assignments))
        nearest_centroids = checkpoint(
            _find_nearest_centroids(assignments, centroids, num_segments)
        )
        release_checkpoints(*previous_checkpoints)
        previous_checkpoints = centroids, nearest_centroids
        reassigned_fraction = F.sum(
            F.when(F.col("nearest") != F.col("segment"), F.col("users"))
        ) / F.sum("users")
        if (
            nearest_centroids.agg(reassigned_fraction).first()[0] or 0
        ) <= convergence_threshold:
            break
        assignments = lookup_join(
            points.drop("segment"),
            nearest_centroids.selectExpr("profile", "nearest AS segment"),
            ["profile"],
        )

    overwrite_table(centroids, centroids_table)
    return lookup_join(user_profiles, nearest_centroids, ["profile"]).select(
        "userid", "row_count", "segment", "distance"
    )


def _build_user_profiles(shares: DataFrame) -> DataFrame:
    """Return each user's most frequent channel (``commonest``) and a 128-bit hash of their shares (``profile``)."""
    hash_parts = [
        F.bit_xor(F.xxhash64(F.lit(part), "channel", "share")).alias(part)
        for part in ("high", "low")
    ]
    top_channel = F.min(F.struct(-F.col("share"), "channel"))["channel"]
    return shares.groupBy("userid", "row_count").agg(
        F.struct(*hash_parts).alias("profile"), top_channel.alias("commonest")
    )


def _initial_segment(user_profiles: DataFrame, num_segments: int) -> Column:
    """Assign a segment to each of the ``num_segments - 1`` most common top channels, and segment 0 to the rest."""
    top_channel_rows = (
        user_profiles.groupBy("commonest")
        .count()
        .orderBy(F.desc("count"), "commonest")
        .take(num_segments - 1)
    )
    channels = F.lit([row.commonest for row in top_channel_rows]).cast("array<string>")
    return F.array_position(channels, F.col("commonest")).cast("int")


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    totals = assignments.groupBy("segment", "channel").agg(
        F.sum(F.col("users") * F.col("share")).alias("total")
    )
    # Each profile's shares sum to 1, so a segment's totals sum to its user count.
    segment_sizes = totals.groupBy("segment").agg(F.sum("total").alias("size"))
    mean_share = (F.col("total") / F.col("size")).alias("mean_share")
    return lookup_join(totals, segment_sizes, ["segment"]).select(
        "segment", "channel", mean_share
    )


def _find_nearest_centroids(
    assignments: DataFrame, centroids: DataFrame, num_segments: int
) -> DataFrame:
    """Return each profile's ``distance`` to its assigned centroid and the segment of its ``nearest`` centroid.

    Since ``|p - c|^2 = |c|^2 + sum(p * (p - 2c))``, profiles can stay sparse: only non-zero channels need a row.
    """
    segment_means = [
        F.when(F.col("segment") == segment, F.col("mean_share"))
        for segment in range(num_segments)
    ]
    squared_norms = centroids.agg(
        F.array(*[F.sum(mean * mean) for mean in segment_means])
    ).scalar()
    channel_means = centroids.groupBy("channel").agg(
        F.array(*[F.zeroifnull(F.sum(mean)) for mean in segment_means]).alias("means")
    )

    share = F.col("share")
    squared_distances = F.col("squares")
    profile_terms = F.array(
        *[
            F.sum(share * (share - 2 * F.col("means")[segment]))
            for segment in range(num_segments)
        ]
    )
    assigned_sq_distance = F.get(squared_distances, "segment")
    min_sq_distance = F.array_min(squared_distances)
    closer_segment = F.when(
        min_sq_distance < assigned_sq_distance - _DISTANCE_TOLERANCE,
        F.array_position(squared_distances, min_sq_distance).cast("int") - 1,
    )
    return (
        lookup_join(assignments, channel_means, ["channel"])
        .groupBy("profile", "users", "segment")
        .agg(profile_terms.alias("squares"))
        .withColumn("norms", squared_norms)
        .withColumn(
            "squares",
            F.zip_with(
                squared_distances,
                "norms",
                lambda term, squared_norm: term + squared_norm,
            ),
        )
        .select(
            "profile",
            "users",
            "segment",
            F.sqrt(F.greatest(assigned_sq_distance, F.lit(0.0))).alias("distance"),
            F.coalesce(closer_segment, "segment").alias("nearest"),
        )
    )
