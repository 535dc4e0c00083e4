"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
merges nodes into nearby nodes with a lower hash. The graph shrinks by a constant factor per iteration, so
even a long chain converges in a logarithmic number of iterations, each on less data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.session import checkpoint, materialised, release_checkpoints


@materialised
def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` linked to another node by an edge ``(a, b)``.

    The label is deterministic and is one of the component's nodes. Neighbour lists are never collected:
    each step uses either a partial aggregation or a join that can be split across tasks.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        mappings.append(checkpoint(_find_merge_targets(edges, seed=len(mappings))))
        previous_edges = edges
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        )
        release_checkpoints(previous_edges)

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return checkpoint(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour or that neighbour's lowest-hash neighbour, whichever hashes lower.

    The second hop contracts a whole star subgraph, such as one around a shared account, in one iteration.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed))

    directed_edges = edges.union(edges.select("b", "a")).toDF("node", "near")
    first_hop = directed_edges.groupBy("node").agg(
        F.min_by("near", hash_node("near")).alias("near")
    )
    target = F.when(hash_node("far") < hash_node("near"), F.col("far")).otherwise(
        F.col("near")
    )
    return lookup_join(first_hop, first_hop.toDF("near", "far"), ["near"]).select(
        "node", target.alias("component")
    )


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(df, labels.toDF(node_col, "_label"), [node_col], "left")
    return labelled.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")
