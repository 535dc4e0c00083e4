"""Tests for the embedding range join and graph-based k-NN search against brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import neighbours, range_join
from quayside.llm.neighbour_graph import build_graph
from quayside.llm.neighbours import nearest_neighbours
from quayside.llm.range_join import embedding_classes
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import as_multiset

SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), SCHEMA).coalesce(3)


def make_clustered_vectors(num_vectors, num_clusters, dim, spread):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(num_clusters, dim))
    return centroids[np.arange(num_vectors) % num_clusters] + spread * rng.normal(
        size=(num_vectors, dim)
    )


@pytest.mark.parametrize(("width", "spread"), [(7, 3.0), (32, 0.35)])
def test_range_join_finds_all_links_across_cells_and_tiles(
    hostile_spark, width, spread
):
    matrix = make_clustered_vectors(600, 12, width, spread)
    matrix[:200] = matrix[0] + 0.01 * matrix[200:400]
    matrix[-20:] = matrix[-21]
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = find_connected_components(range(600), np.argwhere(adjacency).tolist())
    expected = [
        (i, adjacency[i].sum() - 1, components[i], components[i] == i)
        for i in range(600)
    ]
    expected += [(600 + i, 0, 600 + i, True) for i in range(2 * len(INVALID_VECTORS))]
    df = with_conflicting_columns(
        table(hostile_spark, [*matrix.tolist(), *INVALID_VECTORS, *INVALID_VECTORS]),
        "vector",
        "kept",
        "cell",
    )
    assert as_multiset(embedding_classes(df, cell_size=40)) == as_multiset(expected)


def test_threshold_is_inclusive_and_all_rows_are_returned(spark):
    rows = [
        (1, [1.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [0.0, 1e200]),
        (4, [0.0, 1e-200]),
        (4, [0.0, 1e-200]),
    ]
    rows += [(None, [0.0, 2.0]), (5, [-9.0, -3.0, -3.0, -1.0001]), (6, [-1.0])]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 3, 3, True),
        *[(4, 3, 3, False)] * 2,
        (None, 3, 3, False),
    ]
    result_df = embedding_classes(spark.createDataFrame(rows, SCHEMA))
    assert as_multiset(result_df) == as_multiset(
        [*expected, (5, 0, 5, True), (6, 0, 6, True)]
    )


def test_threshold_comparison_uses_double_precision(spark):
    rng, vectors = np.random.default_rng(2), []
    for cosine in [0.9 + 1e-11, 0.9 - 1e-11] * 40:
        base, orthogonal = np.linalg.qr(rng.normal(size=(256, 2)))[0].T
        vectors += [
            base.tolist(),
            (cosine * base + np.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
    vectors += [[0.0, 1.0], [-0.0, 1.0]]
    results = sorted(embedding_classes(table(spark, vectors)).collect())
    assert [row.n_links for row in results] == [1, 1, 0, 0] * 40 + [1, 1]


def test_vectors_far_from_cell_boundaries_are_not_replicated(spark):
    points_df = table(spark, [[1.0, 0.05], [0.05, 1.0], [1.0, 0.95], [0.95, 1.0]]).toDF(
        "point", "vector"
    )
    assigned_df = range_join._assign_cells(points_df, np.eye(2), radius=np.sqrt(0.2))
    assert [(row.home, row.visits) for row in sorted(assigned_df.collect())] == [
        (0, []),
        (1, []),
        (0, []),
        (1, [0]),
    ]


def test_nn_descent_achieves_high_recall(spark):
    matrix = make_clustered_vectors(3000, 1, 8, 1.0)
    graph = build_graph(table(spark, matrix.tolist()), degree=12).collect()
    node_index = {row.node: i for i, row in enumerate(graph)}
    matrix = np.array([row.vector for row in graph])
    ground_truth = [
        np.argsort(np.linalg.norm(matrix - vector, axis=1))[1:11]
        for vector in matrix[:200]
    ]
    assert (
        np.mean(
            [
                np.isin(expected, [node_index[node] for node in row.near])
                for expected, row in zip(ground_truth, graph)
            ]
        )
        > 0.95
    )


def test_beam_widens_until_target_recall_is_reached(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_NUMBERS_PER_NODE_BLOCK", 10_000)
    monkeypatch.setattr(neighbours, "_QUERIES_PER_VISIT", 40)
    matrix = make_clustered_vectors(1500, 1, 32, 1.0)
    matrix[1000:] = matrix[0]
    df = table(spark, matrix.tolist())
    graph = build_graph(df, degree=6, max_passes=1)
    results = nearest_neighbours(
        df, df.filter("vec_id % 25 = 0"), graph=graph, beam=16
    ).collect()
    hits = 0
    for query_id in range(0, 1500, 25):
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        matches = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in matches] == list(range(1, 11))
        assert [row.score for row in matches] == pytest.approx(
            sorted(distances[[row.vec_id for row in matches]]), abs=1e-12
        )
        ground_truth = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        hits += len({row.vec_id for row in matches} & set(ground_truth))
    assert hits >= 0.9 * 600


def test_hop_loads_no_more_nodes_than_requested(spark, monkeypatch):
    original_hop, node_counts = neighbours._hop, []

    def spy_hop(state, graph, *args):
        node_counts.append(
            (
                graph.count(),
                sum(
                    len(request.nodes)
                    for row in state.collect()
                    for request in row.asks
                ),
            )
        )
        return original_hop(state, graph, *args)

    monkeypatch.setattr(neighbours, "_hop", spy_hop)
    monkeypatch.setattr(neighbours, "_NUMBERS_PER_NODE_BLOCK", 20)
    matrix = make_clustered_vectors(601, 1, 4, 1.0)
    df = table(spark, matrix.tolist())
    corpus_df = df.filter("vec_id > 0")
    result_df = nearest_neighbours(
        corpus_df,
        df.filter("vec_id = 0"),
        graph=build_graph(corpus_df, degree=8, max_passes=1),
    )
    ground_truth = np.argsort(np.linalg.norm(matrix - matrix[0], axis=1))[1:11]
    assert [row.vec_id for row in sorted(result_df.collect())] == ground_truth.tolist()
    assert node_counts and all(loaded <= requested for loaded, requested in node_counts)


def test_search_handles_ties_duplicates_and_invalid_rows(hostile_spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [1.0, 1.0]),
        (4, [1.0, -1.0]),
        (3, [1.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (6, [4.0, 4.0]),
        (6, [9.0, 9.0]),
        *((100 * i, vector) for i, vector in enumerate(INVALID_VECTORS, 1)),
    ]
    rows = with_conflicting_columns(
        hostile_spark.createDataFrame(rows, SCHEMA), "rank", "score", "query_id", "node"
    )
    result_df = nearest_neighbours(rows, rows.filter(F.col("vec_id") % 100 == 0))
    assert as_multiset(result_df) == as_multiset(
        [(0, 1, 3, 0.0), (0, 2, 4, 1.0), (0, 3, 5, 1.0), (0, 4, 6, 5.0)]
    )


@pytest.mark.parametrize("vectors", [[], [[1.0]]])
def test_empty_and_single_row_tables_have_no_neighbours(spark, vectors):
    df = table(spark, vectors)
    assert nearest_neighbours(df, df).collect() == []
    assert as_multiset(embedding_classes(df)) == as_multiset(
        [(0, 0, 0, True)] * len(vectors)
    )
