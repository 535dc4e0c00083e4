"""Build an approximate k-nearest-neighbour graph with NN-descent.

Based on Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity measures"
(WWW 2011): a neighbour of a neighbour is likely to be a neighbour. Each node has a *candidate pool* of its ``degree``
nearest known neighbours and its nearest reverse neighbours. Each pass joins the pools to their members' vectors,
compares the members of each pool pairwise (the local join), and proposes to every node the candidates closer than
its farthest neighbour. Pool size is capped, so a hub costs no more than any other node.

Each task processes blocks of a few thousand nodes. Edges are shuffled as one adjacency-list row per node, and
vectors as one row per pair of blocks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    parent_indices,
    element_positions,
    run_offsets,
    to_list_array,
)
from quayside.llm.vectors import is_valid_vector, pairwise_squared_distances, to_matrix
from quayside.session import checkpoint, materialised, release_checkpoints

_EDGE_SCHEMA = (
    "node BIGINT, near ARRAY<BIGINT>, distance ARRAY<FLOAT>, fresh ARRAY<BOOLEAN>"
)
_VALUES_PER_BLOCK = 1 << 24
_MIN_BLOCKS = 12
_INITIAL_BLOCK_SIZE = 512
_POOL_BATCH_SIZE = 256


class _Arcs(NamedTuple):
    """Directed edges from ``node`` to ``near``, with squared distances. ``fresh`` marks edges not yet used in a pass."""

    node: np.ndarray
    near: np.ndarray
    distance: np.ndarray
    fresh: np.ndarray

    @classmethod
    def of(cls, adjacency: pa.Table) -> "_Arcs":
        (near, counts), (distance, _), (fresh, _) = (
            flatten_list_array(adjacency[name]) for name in cls._fields[1:]
        )
        return cls(
            np.repeat(adjacency["node"].to_numpy(), counts), near, distance, fresh
        )

    def nearest(self, k: int) -> "_Arcs":
        """Return each node's ``k`` shortest distinct edges, sorted by distance. An already known edge is not fresh."""
        src, dst = (
            np.unique(ids, return_inverse=True)[1] for ids in (self.node, self.near)
        )
        order = np.argsort(src << 33 | dst << 1 | self.fresh)
        distinct = order[run_offsets(src[order], dst[order])[:-1]]
        order = distinct[
            np.argsort(
                src[distinct] << 32 | self.distance[distinct].view(np.uint32),
                kind="stable",
            )
        ]
        top_k = order[element_positions(np.diff(run_offsets(src[order]))) < k]
        return _Arcs(*(column[top_k] for column in self))

    def both_ways(self) -> "_Arcs":
        return _Arcs(
            *map(
                np.concatenate,
                zip(self, (self.near, self.node, self.distance, self.fresh)),
            )
        )

    def lists(self) -> pa.Table:
        offsets = run_offsets(self.node)
        return pa.table(
            [
                self.node[offsets[:-1]],
                *(to_list_array(column, offsets) for column in self[1:]),
            ],
            self._fields,
        )


@materialised
def build_graph(
    df: DataFrame,
    vector: str = "embedding",
    degree: int = 24,
    max_passes: int = 12,
    convergence_ratio: float = 0.85,
) -> DataFrame:
    """Return one row per distinct valid vector: ``node``, ``vector`` and up to ``2 * degree`` neighbours in ``near``.

    A node id is the ``xxhash64`` of its vector. Iteration stops once a pass leaves at least ``convergence_ratio``
    of the edges unchanged. Vectors that fail :func:`quayside.llm.vectors.is_valid_vector` are dropped; empty input
    gives no nodes.
    """
    nodes = df.filter(is_valid_vector(vector)).select(
        F.xxhash64(vector).alias("node"), F.col(vector).alias("vector")
    )
    nodes = checkpoint(nodes.dropDuplicates(["node"]))
    num_nodes, dim = nodes.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("vector")))
    ).first()
    num_blocks = max(
        _MIN_BLOCKS,
        num_nodes * 2 * degree * max(dim, 2 * degree) // _VALUES_PER_BLOCK + 1,
    )

    pools = checkpoint(
        _build_candidate_pools(
            _initial_candidates(
                nodes, num_nodes // _INITIAL_BLOCK_SIZE + 1, dim, degree
            ),
            num_blocks,
            degree,
        )
    )
    for _ in range(max_passes):
        known_edges = pools.withColumn(
            "fresh", F.array_repeat(F.lit(False), F.size("near"))
        )
        candidates = _local_join_candidates(nodes, pools, num_blocks, dim, degree)
        prev_pools = pools
        pools = checkpoint(
            _build_candidate_pools(
                candidates.unionByName(known_edges), num_blocks, degree
            )
        )
        release_checkpoints(prev_pools)
        num_fresh, num_edges = pools.agg(
            F.sum(F.size(F.array_remove("fresh", False))), F.sum(F.size("fresh"))
        ).first()
        if not num_edges or num_fresh <= (1 - convergence_ratio) * num_edges:
            break
    return nodes.join(pools.select("node", "near"), "node", "left")


def _assign_blocks(df: DataFrame, num_blocks: int) -> DataFrame:
    return df.withColumn("block", F.pmod("node", F.lit(num_blocks)))


def _initial_candidates(
    nodes: DataFrame, num_blocks: int, dim: int, degree: int
) -> DataFrame:
    """Find each node's nearest neighbours within a random block of a few hundred nodes, twice so that blocks overlap."""

    def brute_force_knn(block: pa.Table) -> pa.Table:
        ids = block["node"].to_numpy()
        matrix = to_matrix(block["vector"], dim)
        sq_distances = pairwise_squared_distances(matrix, matrix).astype(np.float32)
        src = np.repeat(np.arange(len(ids)), min(degree + 1, len(ids)))
        dst = np.argsort(sq_distances, axis=1)[:, : degree + 1].ravel()
        src, dst = src[src != dst], dst[src != dst]
        return _Arcs(
            ids[src], ids[dst], sq_distances[src, dst], np.ones(len(src), bool)
        ).lists()

    replicated = nodes.withColumn("draw", F.explode(F.lit([0, 1])))
    replicated = replicated.withColumn(
        "block", F.pmod(F.xxhash64("node", "draw"), F.lit(num_blocks))
    )
    return replicated.groupBy("draw", "block").applyInArrow(
        brute_force_knn, _EDGE_SCHEMA
    )


def _build_candidate_pools(
    candidates: DataFrame, num_blocks: int, degree: int
) -> DataFrame:
    """Keep each node's ``degree`` nearest candidates, then add its reverse neighbours, up to ``2 * degree`` in all."""

    def select_and_symmetrise(block: pa.Table) -> pa.Table:
        return _Arcs.of(block).nearest(degree).both_ways().nearest(2 * degree).lists()

    def merge_neighbours(block: pa.Table) -> pa.Table:
        return _Arcs.of(block).nearest(2 * degree).lists()

    selected = (
        _assign_blocks(candidates, num_blocks)
        .groupBy("block")
        .applyInArrow(select_and_symmetrise, _EDGE_SCHEMA)
    )
    return (
        _assign_blocks(selected, num_blocks)
        .groupBy("block")
        .applyInArrow(merge_neighbours, _EDGE_SCHEMA)
    )


def _join_pool_members(
    pools: DataFrame, nodes: DataFrame, num_blocks: int, dim: int
) -> DataFrame:
    """Fetch the member vectors and radii for each block of pools, as one packed row per block that owns any members."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            senders = batch["block"].to_numpy()
            for sender in np.unique(senders):
                member_ids = (
                    batch["near"]
                    .filter(senders == sender)
                    .flatten()
                    .unique()
                    .to_numpy()
                )
                member_ids = member_ids[np.argsort(member_ids % num_blocks)]
                offsets = run_offsets(member_ids % num_blocks)
                owner_blocks = member_ids[offsets[:-1]] % num_blocks
                id_lists = to_list_array(member_ids, offsets)
                yield pa.record_batch(
                    {
                        "sender": np.full(len(owner_blocks), sender),
                        "block": owner_blocks,
                        "wanted": id_lists,
                    }
                )

    def lookup_vectors(requests: pa.Table, block_nodes: pa.Table) -> pa.Table:
        block_nodes, (member_ids, counts) = block_nodes.sort_by(
            "node"
        ), flatten_list_array(requests["wanted"])
        indices = np.searchsorted(block_nodes["node"].to_numpy(), member_ids)
        offsets = lengths_to_offsets(counts)
        radii = block_nodes["radius"].fill_null(np.inf).to_numpy()
        matrix = to_matrix(block_nodes["vector"], dim, np.float32)
        return pa.table(
            {
                "block": requests["sender"],
                "ids": to_list_array(member_ids, offsets),
                "radii": to_list_array(radii[indices], offsets),
                "vectors": to_list_array(matrix[indices].ravel(), offsets * dim),
            }
        )

    requests = pools.select("block", "near").mapInArrow(
        build_requests, "sender BIGINT, block BIGINT, wanted ARRAY<BIGINT>"
    )
    cogrouped = requests.groupBy("block").cogroup(
        _assign_blocks(nodes, num_blocks).groupBy("block")
    )
    return cogrouped.applyInArrow(
        lookup_vectors,
        "block BIGINT, ids ARRAY<BIGINT>, radii ARRAY<FLOAT>, vectors ARRAY<FLOAT>",
    )


def _local_join_candidates(
    nodes: DataFrame, pools: DataFrame, num_blocks: int, dim: int, degree: int
) -> DataFrame:
    """Return edges between members of the same pool where the target is closer than the source's farthest neighbour."""

    def local_join(block: pa.Table, block_members: pa.Table) -> pa.Table:
        ids, radii, matrix = (
            flatten_list_array(block_members[name])[0]
            for name in ("ids", "radii", "vectors")
        )
        ids, first_indices = np.unique(ids, return_index=True)
        radii = radii[first_indices]
        matrix = matrix.reshape(-1, dim)[first_indices]
        (near, counts), (fresh, _) = flatten_list_array(
            block["near"]
        ), flatten_list_array(block["fresh"])
        positions = parent_indices(counts), element_positions(counts)
        padded_members = np.full((len(counts), counts.max()), -1)
        is_fresh = np.zeros((len(counts), counts.max()), bool)
        padded_members[positions], is_fresh[positions] = (
            np.searchsorted(ids, near),
            fresh,
        )

        edge_batches = []
        for start in range(0, len(counts), _POOL_BATCH_SIZE):
            batch_members = padded_members[start : start + _POOL_BATCH_SIZE]
            batch_fresh = is_fresh[start : start + _POOL_BATCH_SIZE]
            # Centre each pool on its first member so that float32 preserves the differences between near duplicates.
            centred = matrix[batch_members] - matrix[batch_members[:, :1]]
            sq_distances = pairwise_squared_distances(centred, centred)
            is_candidate = (sq_distances < radii[batch_members][:, :, None]) & (
                batch_fresh[:, :, None] | batch_fresh[:, None, :]
            )
            pool_index, src_pos, dst_pos = np.nonzero(is_candidate)
            src = batch_members[pool_index, src_pos]
            dst = batch_members[pool_index, dst_pos]
            is_valid = (src != dst) & (src >= 0) & (dst >= 0)
            edge_batches.append(
                (src[is_valid], dst[is_valid], sq_distances[is_candidate][is_valid])
            )
        src, dst, distance = map(np.concatenate, zip(*edge_batches))
        return (
            _Arcs(ids[src], ids[dst], distance, np.ones(len(src), bool))
            .nearest(degree)
            .lists()
        )

    node_radii = pools.select("node", F.get("distance", degree - 1).alias("radius"))
    pools = _assign_blocks(pools.drop("distance"), num_blocks)
    members = _join_pool_members(pools, nodes.join(node_radii, "node"), num_blocks, dim)
    return (
        pools.groupBy("block")
        .cogroup(members.groupBy("block"))
        .applyInArrow(local_join, _EDGE_SCHEMA)
    )
