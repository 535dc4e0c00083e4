"""Removal effects in an absorbing Markov chain: the success rate with each state removed in turn.

Let the fundamental matrix ``N = (I - Q)^-1`` hold the expected visits from one state to another, ``v`` the
expected visits from the start and ``x`` the success probability from each state. A path enters state ``c`` with
probability ``v[c] / N[c, c]``, so removing ``c`` lowers the success rate by ``v[c] * x[c] / N[c, c]``. A single
inverse therefore covers all states.

The full inverse is never computed. Each state gets an auxiliary entry node and exit node. The real states are
then eliminated block by block, as in Gaussian elimination: one task inverts the block's matrix, and joins replace
all paths through the block with direct edges. The remaining edges from each state's entry node have weight
``N[c, c]`` to its own exit node and ``x[c]`` to success. Rare states are eliminated first to limit fill-in.

Edges are rows ``(source, dest, weight)``. States are numbered from 1, the entry and exit nodes of state ``c`` are
both ``-c``, and success is 0.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.operators.sequences import (
    sort_into_slices,
    row_number,
    with_window_columns,
)
from quayside.session import checkpoint, materialised, release_checkpoints

# A block's matrix takes 8 MB at this size.
STATES_PER_BLOCK = 1000


@materialised
def success_without_each(
    steps: DataFrame, block_states: int = STATES_PER_BLOCK
) -> DataFrame:
    """Return each ``state`` with the ``base_rate`` of success and the rate after removing it, ``rate_without``.

    ``steps`` holds observed transition counts, one row per ``state`` and ``next_state`` (null at the end of a path).
    Of each row's ``steps``, ``starts`` counts those that began a path and ``successes`` those that ended in success.
    """
    steps = checkpoint(steps)
    states = steps.groupBy("state").agg(F.sum("steps").alias("visits"))
    states = with_window_columns(
        sort_into_slices(states, [], ["visits", "state"]), [], source=row_number()
    )
    states = checkpoint(states.select("state", "visits", "source"))
    num_states, num_paths, num_successes = steps.agg(
        F.count_distinct("state"), F.sum("starts"), F.sum("successes")
    ).first()

    edges = checkpoint(_build_transition_edges(steps, states))
    for first_id in range(1, num_states + 1, block_states):
        prev_edges = edges
        edges = checkpoint(
            _eliminate_states(
                edges, first_id, min(first_id + block_states - 1, num_states)
            )
        )
        release_checkpoints(prev_edges)

    solution = edges.groupBy((-F.col("source")).alias("source")).agg(
        F.zeroifnull(F.sum(F.when(F.col("dest") == 0, F.col("weight")))).alias(
            "success"
        ),
        F.sum(F.when(F.col("dest") < 0, F.col("weight"))).alias("returns"),
    )
    # A chain fitted to observed paths reproduces their success rate and their mean visits per path.
    base_rate = F.lit(num_successes).cast("double") / num_paths
    rate_drop = F.col("visits") / num_paths * F.col("success") / F.col("returns")
    return states.join(solution, "source").select(
        "state",
        base_rate.alias("base_rate"),
        F.greatest(base_rate - rate_drop, F.lit(0.0)).alias("rate_without"),
    )


def _build_transition_edges(steps: DataFrame, states: DataFrame) -> DataFrame:
    """Build edges weighted by transition probability, plus each state's entry, exit and zero-weight self-loop."""
    destinations = states.selectExpr("state AS next_state", "source AS dest")
    transitions = lookup_join(
        lookup_join(steps, states, ["state"]), destinations, ["next_state"], "left"
    )
    probabilities = transitions.selectExpr(
        "source", "zeroifnull(dest)", "if(dest IS NULL, successes, steps) / visits"
    )
    auxiliary_edges = states.selectExpr(
        "stack(3, -source, source, 1D, source, -source, 1D, source, source, 0D)"
    )
    return probabilities.union(auxiliary_edges).toDF("source", "dest", "weight")


def _eliminate_states(edges: DataFrame, first_id: int, last_id: int) -> DataFrame:
    """Eliminate states ``first_id`` to ``last_id`` inclusive, replacing all paths through them with direct edges."""

    def invert_block(block_edges: pa.Table) -> pa.Table:
        source, dest, weight = (column.to_numpy() for column in block_edges.columns[:3])
        matrix = np.eye(last_id - first_id + 1)
        np.subtract.at(matrix, (source - first_id, dest - first_id), weight)
        visits = np.linalg.inv(matrix)
        source, dest = np.nonzero(visits)
        return pa.table(
            {
                "source": source + first_id,
                "dest": dest + first_id,
                "weight": visits[source, dest],
            }
        )

    from_block, to_block = (
        F.col(endpoint).between(first_id, last_id) for endpoint in ("source", "dest")
    )
    block_edges = edges.filter(from_block & to_block).withColumn(
        "block", F.lit(first_id)
    )
    visits = block_edges.groupBy("block").applyInArrow(
        invert_block, "source BIGINT, dest BIGINT, weight DOUBLE"
    )
    incoming = _sum_matrices(
        _multiply_entries(edges.filter(~from_block & to_block), visits)
    )
    outgoing = edges.filter(from_block & ~to_block)
    return _sum_matrices(
        edges.filter(~from_block & ~to_block),
        _multiply_entries(incoming, outgoing.filter("dest >= 0")),
        _multiply_entries(incoming.filter("source > 0"), outgoing.filter("dest < 0")),
        # Of the entry-to-exit edges, only those belonging to the same state are needed.
        _multiply_entries(incoming.filter("source < 0"), outgoing).filter(
            "source = dest"
        ),
    )


def _multiply_entries(left: DataFrame, right: DataFrame) -> DataFrame:
    two_hop_paths = left.toDF("source", "via", "first").join(
        right.toDF("via", "dest", "second"), "via"
    )
    return two_hop_paths.select(
        "source", "dest", (F.col("first") * F.col("second")).alias("weight")
    )


def _sum_matrices(*matrices: DataFrame) -> DataFrame:
    return (
        reduce(DataFrame.unionByName, matrices)
        .groupBy("source", "dest")
        .agg(F.sum("weight").alias("weight"))
    )
