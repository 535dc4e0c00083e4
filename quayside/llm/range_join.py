"""Cluster near-duplicate embeddings exactly, using a metric range join.

For unit vectors, a cosine similarity of at least ``c`` equals a distance of at most ``r = sqrt(2 - 2c)``. Each
vector is assigned to the Voronoi cell of its nearest pivot, its home cell. By the triangle inequality, it can have
a match in another cell only if that cell's pivot is at most ``2r`` farther away than its own and the boundary
between the two cells is within ``r``. The vector is replicated to those cells, in only one direction for each pair
of cells. Cells are then joined independently in tiles of bounded size, so a skewed cell is split across many tasks.

Each tile returns link counts and a spanning forest instead of the matching pairs. Pruning depends on the data:
clustered vectors need no replication, while uniform high-dimensional vectors are replicated to up to half the cells.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import lengths_to_offsets, to_list_array
from quayside.llm.graphs import link_classes, union_components, relabel
from quayside.llm.vectors import is_valid_vector, pairwise_squared_distances, to_matrix
from quayside.operators.joins import lookup_join
from quayside.session import checkpoint, materialised, release_checkpoints

_SAMPLE_PER_PIVOT = 16
_PIVOT_PASSES = 3
_ROW_BATCH_SIZE = 256
_FINGERPRINT_COLUMNS = ("high", "low")

# Widens the pruning bounds by more than the worst rounding error. Not applied to the final similarity check.
_TOLERANCE = 1e-6


def embedding_classes(
    df: DataFrame,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = 0.9,
    cell_size: int = 4096,
    max_pivots: int = 2048,
) -> DataFrame:
    """Link all pairs of rows whose cosine similarity, computed in double precision, is at least ``min_cosine``.

    Return each row's ``key_col``, ``n_links`` (the number of other rows it links to), ``component_id`` (the smallest
    key in its connected component) and ``kept`` (whether it has that key). One pivot is used per ``cell_size``
    distinct vectors, up to ``max_pivots``, with 16 vectors sampled per pivot. Neither setting affects the result.

    Vectors that are null, empty or zero, or that contain a null, NaN or infinity, have no links. Shorter vectors
    are zero-padded. Identical vectors are deduplicated for the join and link to each other; this includes
    duplicate rows, all of which are returned. A null key is never the id of a component that has a non-null key.
    Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("The least cosine must be from -1 to below 1")
    keyed = df.select(
        F.col(key_col).alias("key"),
        F.when(is_valid_vector(vector_col), F.col(vector_col)).alias("vector"),
    )
    components = _assign_components(keyed, min_cosine, cell_size, max_pivots)
    return components.withColumn(
        "kept", F.col("key").eqNullSafe(F.col("component_id"))
    ).withColumnRenamed("key", key_col)


@materialised
def _assign_components(
    df: DataFrame, min_cosine: float, cell_size: int, max_pivots: int
) -> DataFrame:
    by_vector = df.dropna(subset="vector").groupBy("vector")
    points = by_vector.agg(F.count("*").alias("copies"), F.min("key").alias("first"))
    points = checkpoint(points.withColumn("point", F.monotonically_increasing_id()))
    num_points, dim = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not num_points:
        return df.select(
            "key",
            F.lit(0).cast("long").alias("n_links"),
            F.col("key").alias("component_id"),
        )

    pivots = _fit_centroids(points, min(max_pivots, num_points // cell_size + 1), dim)
    assigned = checkpoint(
        _assign_cells(points.drop("first"), pivots, np.sqrt(2 - 2 * min_cosine))
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, dim, min_cosine)

    tiles = _build_tiles(assigned, 2 * cell_size).groupBy("cell", "row", "column")
    matches = checkpoint(
        tiles.applyInArrow(join_tile, "point BIGINT, links BIGINT, root BIGINT")
    )
    release_checkpoints(assigned)

    labels = link_classes(
        matches.selectExpr("point AS a", "root AS b").filter("a != b")
    )
    labelled = relabel(
        _fingerprint_vectors(points).withColumn("label", F.col("point")),
        "label",
        labels,
    )
    labelled = lookup_join(
        labelled,
        labelled.groupBy("label").agg(F.min("first").alias("component")),
        ["label"],
    )
    labelled = labelled.join(
        matches.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
    )
    return lookup_join(
        _fingerprint_vectors(df), labelled, _FINGERPRINT_COLUMNS, "left"
    ).select(
        "key",
        F.zeroifnull(F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "key").alias("component_id"),
    )


def _fingerprint_vectors(df: DataFrame) -> DataFrame:
    """Replace ``vector`` with a 128-bit hash, used as the join key from rows to points to avoid shuffling vectors."""
    hash_cols = {
        name: F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(name), "vector"))
        for name in _FINGERPRINT_COLUMNS
    }
    return df.withColumns(hash_cols).drop("vector")


def _scale_vectors(
    vectors: pa.Array | pa.ChunkedArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector losslessly by a power of two so squaring cannot overflow; return the matrix and its norms."""
    matrix = to_matrix(vectors, dim)
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return matrix, np.linalg.norm(matrix, axis=1)


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix, norms = _scale_vectors(vectors, dim)
    return matrix / norms[:, None]


def _fit_centroids(points: DataFrame, num_pivots: int, dim: int) -> np.ndarray:
    """Fit pivots near the cluster centres by running a few k-means iterations on a sample."""
    sample = (
        points.orderBy(F.xxhash64("vector"))
        .limit(num_pivots * _SAMPLE_PER_PIVOT)
        .select("vector")
    )
    sample = _unit_vectors(sample.toArrow()["vector"], dim)
    pivots = sample[:num_pivots]
    for _ in range(_PIVOT_PASSES):
        chunks = np.array_split(sample, _SAMPLE_PER_PIVOT)
        assignments = np.concatenate(
            [
                pairwise_squared_distances(chunk, pivots).argmin(axis=1)
                for chunk in chunks
            ]
        )
        pivots = np.stack(
            [
                sample[assignments == cell].mean(axis=0)
                for cell in np.unique(assignments)
            ]
        )
    return pivots


def _assign_cells(points: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Add ``home``, the cell of each point's nearest pivot, and ``visits``, the cells it is replicated to."""
    cells = np.arange(len(pivots))

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_dists = np.sqrt(pairwise_squared_distances(pivots, pivots))
        for batch in batches:
            for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
                chunk = batch.slice(start, _ROW_BATCH_SIZE)
                sq_dists = pairwise_squared_distances(
                    _unit_vectors(chunk["vector"], pivots.shape[1]), pivots
                )
                home_cell = sq_dists.argmin(axis=1)
                min_sq_dist = sq_dists.min(axis=1, keepdims=True)
                near_pivot = (
                    np.sqrt(sq_dists) <= np.sqrt(min_sq_dist) + 2 * radius + _TOLERANCE
                )
                near_boundary = (
                    sq_dists - min_sq_dist
                    <= 2 * pivot_dists[home_cell] * radius + _TOLERANCE
                )
                delta = cells - home_cell[:, None]
                replica_mask = (
                    near_pivot
                    & near_boundary
                    & (delta != 0)
                    & ((delta > 0) == (delta % 2 == 0))
                )
                replica_cells = to_list_array(
                    np.nonzero(replica_mask)[1],
                    lengths_to_offsets(replica_mask.sum(axis=1)),
                )
                yield chunk.append_column("home", pa.array(home_cell)).append_column(
                    "visits", replica_cells
                )

    placeholder_cols = {
        "home": F.lit(None).cast("long"),
        "visits": F.lit(None).cast("array<long>"),
    }
    return points.mapInArrow(
        assign_partition, points.withColumns(placeholder_cols).schema
    )


def _build_tiles(assigned: DataFrame, tile_size: int) -> DataFrame:
    """Split each cell into a grid of tiles, with its home points (``host``) on rows and all its points on columns."""
    exploded = assigned.select(
        "*", F.explode(F.array_append("visits", F.col("home"))).alias("cell")
    )
    is_home_cell = F.col("cell") == F.col("home")
    grid_shape = [
        F.ceil(F.count_if(is_home_cell) / tile_size).alias("rows"),
        F.ceil(F.count("*") / tile_size).alias("columns"),
    ]
    # Safe to broadcast: one row per pivot.
    exploded = exploded.join(
        F.broadcast(exploded.groupBy("cell").agg(*grid_shape).filter("rows > 0")),
        "cell",
    )

    def assign_tiles(
        points: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return points.select(
            *("cell", "point", "copies", "vector"),
            F.lit(hash_axis == "row").alias("host"),
            is_home_cell.alias("resident"),
            F.pmod(F.xxhash64("point"), F.col(f"{hash_axis}s")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )

    return assign_tiles(exploded.filter(is_home_cell), "row", "column").unionByName(
        assign_tiles(exploded, "column", "row")
    )


def _join_tile(tile: pa.Table, dim: int, min_cosine: float) -> pa.Table:
    """Return each matched point's count of linked rows in this tile and its root in the spanning forest.

    A single-precision prefilter drops points that have no match even under worst-case rounding error. The
    remaining candidates are verified in double precision, which alone determines the result.
    """
    matrix, norms = _scale_vectors(tile["vector"], dim)
    point_ids, copies, is_build, is_home = (
        tile[name].to_numpy() for name in ("point", "copies", "host", "resident")
    )
    build_idx = np.flatnonzero(is_build)
    probe_idx = np.flatnonzero(~is_build)
    unit_vectors = (matrix / norms[:, None]).astype(np.float32)
    build_vectors = unit_vectors[build_idx].T
    threshold = min_cosine - (dim + 4) * float(np.finfo(np.float32).eps)
    link_counts = np.zeros(len(point_ids), np.int64)
    roots = np.arange(len(point_ids))
    for start in range(0, len(probe_idx), _ROW_BATCH_SIZE):
        probes = probe_idx[start : start + _ROW_BATCH_SIZE]
        is_candidate = unit_vectors[probes] @ build_vectors >= threshold
        probes = probes[is_candidate.any(axis=1)]
        candidates = build_idx[is_candidate.any(axis=0)]
        a, b = np.nonzero(
            matrix[probes]
            @ matrix[candidates].T
            / np.outer(norms[probes], norms[candidates])
            >= min_cosine
        )
        a, b = probes[a], candidates[b]
        # Home points are on both sides of the join, so their pairs appear twice. Keep one ordering.
        keep = ~is_home[a] | (point_ids[a] < point_ids[b])
        a, b = a[keep], b[keep]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = union_components(roots, a, b)
    has_links = link_counts > 0
    return pa.table(
        {
            "point": point_ids[has_links],
            "links": link_counts[has_links],
            "root": point_ids[roots[has_links]],
        }
    )
