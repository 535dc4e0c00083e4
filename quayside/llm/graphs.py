"""Cluster duplicates by finding the connected components of a graph of duplicate pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.session import checkpoint, materialised


@materialised
def link_classes(edges_df: DataFrame, links_per_task: int = 1 << 20) -> DataFrame:
    """Assign each ``node`` in the edge list ``(a, b)`` the ``label`` of its connected component.

    Each task contracts a bounded number of edges into star graphs, regardless of skew. A node that appears in
    stars from several tasks is assigned to the centre with the lowest hash. The smaller graph of centres is then
    solved recursively, until it fits in a single task.
    """
    edges_df = checkpoint(edges_df.select("a", "b"))
    num_edges = edges_df.count()
    num_partitions = num_edges // links_per_task + 1
    stars_df = checkpoint(
        edges_df.repartition(num_partitions).mapInArrow(
            _emit_star_edges, "node BIGINT, label BIGINT"
        )
    )
    if num_partitions == 1:
        return stars_df
    labels_df = checkpoint(
        stars_df.groupBy("node").agg(
            F.min_by("label", F.xxhash64("label", F.lit(num_edges))).alias("label")
        )
    )
    contracted_df = relabel(
        relabel(stars_df.toDF("a", "b"), "a", labels_df), "b", labels_df
    ).filter("a != b")
    contracted_df = contracted_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    return relabel(labels_df, "label", link_classes(contracted_df, links_per_task))


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined_df = lookup_join(df, labels_df.toDF(column, "new_label"), [column], "left")
    return joined_df.withColumn(column, F.coalesce("new_label", column)).drop(
        "new_label"
    )


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply vectorised union-find to the edges ``(a[i], b[i])`` and return each node's updated root."""
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _emit_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = union_components(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})
