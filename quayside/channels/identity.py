"""Identity resolution: link accounts that share sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.channels.summary import first_last_channels
from quayside.operators.columns import drop_null_rows
from quayside.operators.components import connected_components
from quayside.operators.joins import lookup_join
from quayside.session import checkpoint


def build_account_edges(sessions: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` from a shared session's minimum user ID to each of its users (a star, not all pairs)."""
    session_users = drop_null_rows(sessions.select("sessionid", "userid"))
    shared_sessions = (
        session_users.groupBy("sessionid")
        .agg(F.min("userid").alias("smallest"), F.max("userid").alias("greatest"))
        .filter(F.col("smallest") < F.col("greatest"))
    )
    return lookup_join(session_users, shared_sessions, ["sessionid"]).select(
        F.col("smallest").alias("a"), F.col("userid").alias("b")
    )


def find_linked_groups(sessions: DataFrame) -> DataFrame:
    """Return each user's ``group_id`` (the minimum user ID in their connected component) and ``group_size``."""
    user_components = checkpoint(
        connected_components(build_account_edges(sessions)).withColumnRenamed(
            "node", "userid"
        )
    )
    groups = user_components.groupBy("component").agg(
        F.min("userid").alias("group_id"), F.count("*").alias("group_size")
    )
    users = drop_null_rows(sessions.select("userid")).distinct()
    return users.join(
        lookup_join(user_components, groups, ["component"]), "userid", "left"
    ).select(
        "userid",
        F.coalesce("group_id", "userid").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def first_last_channels_by_group(
    sessions: DataFrame, times: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the first and last channel per ``group_id``, treating all accounts in a group as one user."""
    group_sessions = lookup_join(sessions, groups, ["userid"]).withColumn(
        "userid", F.col("group_id")
    )
    return first_last_channels(group_sessions, times).withColumnRenamed(
        "userid", "group_id"
    )
