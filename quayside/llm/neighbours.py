"""Approximate nearest neighbours, by greedy search in an NN-descent graph.

Each query keeps a *beam* of the nearest nodes visited so far. In one hop, all queries are shuffled to the blocks
that hold the neighbours of their newest nodes. A block returns only the nodes that would enter the beam, along
with their neighbour lists. A query converges when its beam stops changing. Neither the graph nor the queries are
broadcast, and skewed blocks are salted and replicated across several tasks. Most hops serve only the last few
active queries, and shuffle only the nodes that those request.

The required beam width depends on the data, so recall is measured against brute force on a bounded sample of
the queries, and the search continues with double the beam width until the target recall is reached.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    run_offsets,
    to_list_array,
)
from quayside.llm.neighbour_graph import build_graph
from quayside.llm.vectors import is_valid_vector, to_matrix
from quayside.operators.joins import bitmap_filtered_join
from quayside.session import checkpoint, materialised, release_checkpoints

log = logging.getLogger(__name__)

# Memory bounds per UDF call: values in a node block, values in a query block's responses, and queries per block.
_NUMBERS_PER_NODE_BLOCK = 1 << 19
_VALUES_PER_QUERY_BLOCK = 1 << 23
_QUERIES_PER_VISIT = 1 << 16
_MAX_SKEWED_BLOCKS = 10_000

# Number of entry nodes whose neighbours are expanded at the start of a search.
_INITIAL_STEPS = 8

_RESPONSE_SCHEMA = "query BIGINT, nodes ARRAY<BIGINT>, distances ARRAY<DOUBLE>, near ARRAY<ARRAY<BIGINT>>"


@materialised
def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    graph: DataFrame | None = None,
    **search_options,
) -> DataFrame:
    """Return the approximate ``k`` nearest rows for each query, as ``(query_id, rank, <key>, score)``.

    ``queries`` have the ``key`` and ``vector`` columns of ``rows``, and never match rows with their own key.
    The score is the Euclidean distance in double precision; ties go to the smaller key. Pass a stored ``graph``
    from :func:`build_graph` to reuse it. ``search_options`` are forwarded to :func:`search_graph`.

    Rows and queries are dropped if their key is null, or if their vector is null, zero or contains a null, NaN or
    infinity. Shorter vectors are zero-padded. Duplicate rows count once; if a key has several vectors, the
    nearest is used. A query returns all rows if there are fewer than ``k``, and none if the table is empty.
    Other columns are ignored.
    """

    def select_valid(df: DataFrame, id_col: str) -> DataFrame:
        return (
            df.filter(is_valid_vector(vector))
            .select(F.col(key).alias(id_col), F.col(vector).alias("vector"))
            .dropna()
        )

    graph = build_graph(select_valid(rows, "id"), "vector") if graph is None else graph
    candidates = search_graph(
        graph, select_valid(queries, "query_id").distinct(), k + 1, **search_options
    )

    # Among duplicate vectors, only the smallest keys can reach the top k.
    ids = (
        select_valid(rows, "id")
        .select("id", F.xxhash64("vector").alias("node"))
        .distinct()
    )
    ids = _first(ids, Window.partitionBy("node").orderBy("id"), k + 1).drop("rank")
    hits = candidates.join(ids, "node").filter("id != query_id")
    hits = hits.groupBy("query_id", "id").agg(F.min("distance").alias("score"))
    ranked = _first(hits, Window.partitionBy("query_id").orderBy("score", "id"), k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


@materialised
def search_graph(
    graph: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 128,
    min_recall: float = 0.93,
    probes: int = 200,
) -> DataFrame:
    """Return the ``k`` nearest nodes found for each ``(query_id, vector)``, including ties, with their ``distance``.

    The beam width starts at ``beam`` and doubles until ``probes`` sampled queries reach ``min_recall``.
    """
    size_aggs = F.count("*"), F.zeroifnull(F.max(F.size("vector")))
    num_nodes, node_width, fanout = graph.agg(
        *size_aggs, F.zeroifnull(F.max(F.size("near")))
    ).first()
    queries = queries.select(
        "query_id", "vector", F.monotonically_increasing_id().alias("query")
    )
    empty_beam = {
        "beam": F.array().cast("array<long>"),
        "distances": F.array().cast("array<double>"),
    }
    state = checkpoint(queries.withColumns(empty_beam))
    num_queries, query_width = state.agg(*size_aggs).first()
    width, beam, steps = max(node_width, query_width), max(beam, k), _INITIAL_STEPS
    node_blocks = num_nodes * (width + fanout) // _NUMBERS_PER_NODE_BLOCK + 1

    while num_nodes and num_queries:
        # Node ids are hashes, so the lowest are a random sample. A query that is itself a node also starts there.
        entry_nodes = F.lit(
            np.array(
                [
                    row.node
                    for row in graph.select("node")
                    .orderBy("node")
                    .limit(beam)
                    .collect()
                ]
            )
        )
        query_node = F.xxhash64(F.col("vector").cast(graph.schema["vector"].dataType))
        requests = F.transform(
            F.array_union(F.array_append(entry_nodes, query_node), "beam"),
            lambda node: F.struct(
                F.pmod(node, F.lit(node_blocks)).alias("block"),
                F.array(node).alias("nodes"),
            ),
        )
        search = _GraphSearch(
            beam,
            width,
            node_blocks,
            num_queries * beam * fanout**2 // _VALUES_PER_QUERY_BLOCK + 1,
        )
        state = _traverse_graph(
            state.withColumn("asks", requests).withColumns(empty_beam),
            graph,
            num_nodes,
            search,
            steps,
        )
        recall = _estimate_recall(state, graph, k, probes, width)
        log.info("A beam of %d has a recall of %.3f", beam, recall)
        if recall >= min_recall or beam >= num_nodes:
            break
        beam, steps = 2 * beam, beam

    kth_distance = F.try_element_at("distances", F.lit(k))
    results = state.select(
        "query_id",
        kth_distance.alias("last"),
        F.inline(F.arrays_zip("beam", "distances")),
    )
    results = results.filter("last IS NULL OR distances <= last")
    return results.selectExpr("query_id", "beam AS node", "distances AS distance")


def _first(rows: DataFrame, window: Window, n: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= n
    )


def _distances(matrix: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = matrix - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


class _GraphSearch(NamedTuple):
    """Search parameters and the two executor-side phases of a hop."""

    beam: int
    width: int
    node_blocks: int
    query_blocks: int

    def answer(self, asks: pa.Table, block: pa.Table) -> pa.Table:
        """Return, for each query, the requested nodes in this block that lie within its ``radius``."""
        block = block.sort_by("node")
        ids = block["node"].to_numpy()
        matrix = to_matrix(block["vector"], self.width)
        rows, distances = [np.zeros(0, int)], [np.zeros(0)]
        requests = zip(
            to_matrix(asks["vector"], self.width),
            asks["nodes"].to_numpy(),
            asks["radius"].to_numpy(),
        )
        for query, requested, radius in requests:
            indices = np.searchsorted(ids, requested)
            indices = np.sort(
                indices[np.searchsorted(ids, requested, "right") > indices]
            )
            candidate_dists = _distances(matrix[indices], query)
            nearest = np.argsort(candidate_dists, kind="stable")[
                : min(self.beam, (candidate_dists <= radius).sum())
            ]
            rows.append(indices[nearest])
            distances.append(candidate_dists[nearest])
        offsets, rows = lengths_to_offsets(
            [len(query_rows) for query_rows in rows[1:]]
        ), np.concatenate(rows)
        neighbours = block["near"].combine_chunks().take(rows)
        columns = {
            "nodes": ids[rows],
            "distances": np.concatenate(distances),
            "near": neighbours,
        }
        return pa.table(
            {
                "query": asks["query"],
                **{
                    name: to_list_array(values, offsets)
                    for name, values in columns.items()
                },
            }
        )

    def advance(self, queries: pa.Table, responses: pa.Table, steps: int) -> pa.Table:
        """Merge the responses into the beams, and request the neighbours of the ``steps`` nearest new nodes."""
        responses = responses.sort_by("query")
        (nodes, counts), (distances, _) = flatten_list_array(
            responses["nodes"]
        ), flatten_list_array(responses["distances"])
        query_ids = np.repeat(responses["query"].to_numpy(), counts)
        neighbours = pc.list_flatten(responses["near"]).combine_chunks()
        updates = {"beam": [], "distances": [], "asks": []}
        for query, beam_nodes, beam_dists in zip(
            *(queries[name].to_numpy() for name in ("query", "beam", "distances"))
        ):
            span = slice(*np.searchsorted(query_ids, [query, query + 1]))
            candidates = np.concatenate([beam_nodes, nodes[span]])
            candidate_dists = np.concatenate([beam_dists, distances[span]])
            nearest = np.lexsort((candidates, candidate_dists))[: self.beam]
            new_indices = (
                nearest[nearest >= len(beam_nodes)][:steps]
                - len(beam_nodes)
                + span.start
            )
            requested = np.setdiff1d(
                neighbours.take(new_indices).flatten().to_numpy(), candidates
            )
            requested = requested[
                np.argsort(requested % self.node_blocks, kind="stable")
            ]
            by_block = np.split(
                requested, run_offsets(requested % self.node_blocks)[:-1]
            )[1:]
            updates["beam"].append(candidates[nearest])
            updates["distances"].append(candidate_dists[nearest])
            updates["asks"].append(
                [
                    (block_nodes[0] % self.node_blocks, block_nodes)
                    for block_nodes in by_block
                ]
            )
        updated_columns = {
            name: pa.array(lists, queries[name].type) for name, lists in updates.items()
        }
        return pa.table(
            {
                name: updated_columns.get(name, queries[name])
                for name in queries.column_names
            }
        )


@materialised
def _traverse_graph(
    state: DataFrame, graph: DataFrame, nodes: int, search: _GraphSearch, steps: int
) -> DataFrame:
    """Run hops until no query has pending node requests."""
    state = checkpoint(state)
    while True:
        block_counts = (
            state.select(F.explode("asks.block").alias("block"))
            .groupBy("block")
            .count()
        )
        block_counts = block_counts.orderBy(F.desc("count"), "block").take(
            _MAX_SKEWED_BLOCKS
        )
        if not block_counts:
            return state
        copies = [
            (block, count // _QUERIES_PER_VISIT + 1)
            for block, count in block_counts
            if count > _QUERIES_PER_VISIT
        ]
        prev_state = state
        state = checkpoint(
            _hop(
                state,
                _filter_requested_nodes(state, graph, nodes),
                search,
                steps,
                copies,
            )
        )
        release_checkpoints(prev_state)
        steps = search.beam


def _filter_requested_nodes(
    state: DataFrame, graph: DataFrame, nodes: int
) -> DataFrame:
    """Prune a graph of ``nodes`` rows for the next hop. The result never has more rows than were requested."""
    requested = F.flatten("asks.nodes")
    if state.agg(F.sum(F.size(requested))).first()[0] >= nodes:
        return graph
    return bitmap_filtered_join(
        graph,
        state.select(F.explode(requested).alias("node")).distinct(),
        "node",
        "left_semi",
    )


def _hop(
    state: DataFrame,
    graph: DataFrame,
    search: _GraphSearch,
    steps: int,
    copies: list[tuple[int, int]],
) -> DataFrame:
    def with_replica_counts(rows: DataFrame) -> DataFrame:
        if not copies:
            return rows.withColumn("copies", F.lit(1).cast("long"))
        skewed_blocks = F.broadcast(
            state.sparkSession.createDataFrame(copies, "block BIGINT, copies BIGINT")
        )
        return rows.join(skewed_blocks, "block", "left").fillna({"copies": 1})

    def search_block(asks: pa.Table, block: pa.Table) -> pa.Table:
        return search.answer(asks, block)

    def update_beams(queries: pa.Table, responses: pa.Table) -> pa.Table:
        return search.advance(queries.drop_columns("home"), responses, steps)

    radius = F.coalesce(F.get("distances", search.beam - 1), F.lit(np.inf)).alias(
        "radius"
    )
    requests = with_replica_counts(
        state.select("query", "vector", radius, F.inline("asks"))
    )
    requests = requests.withColumn("copy", F.pmod(F.xxhash64("query"), "copies"))
    blocks = with_replica_counts(
        graph.withColumn("block", F.pmod("node", F.lit(search.node_blocks)))
    )
    blocks = blocks.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    cogrouped = requests.groupBy("block", "copy").cogroup(
        blocks.groupBy("block", "copy")
    )
    responses = cogrouped.applyInArrow(search_block, _RESPONSE_SCHEMA).filter(
        "size(nodes) > 0"
    )

    query_block = F.pmod(F.xxhash64("query"), F.lit(search.query_blocks))
    queries, responses = (
        df.withColumn("home", query_block).groupBy("home") for df in (state, responses)
    )
    return queries.cogroup(responses).applyInArrow(update_beams, state.schema)


def _estimate_recall(
    state: DataFrame, graph: DataFrame, k: int, probes: int, width: int
) -> float:
    """Estimate recall@k on a sample of the queries, using one brute-force scan of all nodes."""
    sample = state.orderBy(F.xxhash64("query_id", "vector")).limit(probes)
    sample = sample.select(
        "vector", F.slice("distances", 1, k).alias("distances")
    ).toArrow()
    queries = to_matrix(sample["vector"], width)

    def scan_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["vector"], width)
            nearest = np.stack(
                [np.sort(_distances(matrix, query))[:k] for query in queries]
            )
            yield pa.record_batch(
                {
                    "probe": np.indices(nearest.shape)[0].ravel(),
                    "distance": nearest.ravel(),
                }
            )

    exact = graph.select("vector").mapInArrow(
        scan_top_k, "probe BIGINT, distance DOUBLE"
    )
    exact = _first(exact, Window.partitionBy("probe").orderBy("distance"), k)
    cutoffs = exact.groupBy("probe").agg(F.max("distance"), F.count("*")).collect()
    approx_dists = sample["distances"].to_pylist()
    hits = sum(
        distance <= cutoff * (1 + 1e-12)
        for probe, cutoff, _ in cutoffs
        for distance in approx_dists[probe]
    )
    return hits / sum(count for _, _, count in cutoffs)
