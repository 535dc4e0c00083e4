"""Embeddings as columns and as matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.llm.arrays import flatten_list_array, parent_indices, element_positions


def is_valid_vector(vector: str | Column) -> Column:
    """Whether a vector has a direction: it is not null or zero, and no component is null, NaN or infinite."""
    finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """One row of ``width`` numbers per vector. Shorter vectors are padded with zeros."""
    values, lengths = flatten_list_array(vectors)
    if (lengths == width).all():
        return values.astype(dtype).reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[parent_indices(lengths), element_positions(lengths)] = values
    return matrix


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """From each row of ``left`` to each row of ``right``, up to rounding. Leading axes are batches."""
    products = left @ np.swapaxes(right, -1, -2)
    products *= -2
    products += np.square(left).sum(axis=-1)[..., :, None]
    products += np.square(right).sum(axis=-1)[..., None, :]
    return np.maximum(products, 0, out=products)
