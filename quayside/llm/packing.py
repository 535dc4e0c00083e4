"""Pack training examples into sequences under simultaneous limits on tokens, segments and loss tokens.

This is vector bin packing by the dot-product heuristic of Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for
vector bin packing" (2011). One sequence is open at a time. Of the examples that still fit, it takes the one
whose demand vector best aligns with the remaining capacity, so a sequence with unused loss-token capacity
favours long answers, and one with few tokens left favours short prompts.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    element_positions,
    to_list_array,
)
from quayside.llm.frames import add_row_number, unwrap_row, wrap_row
from quayside.llm.tokens import TOKEN_ID_DTYPE
from quayside.session import checkpoint, release_checkpoints

# The dot product is divided by this power of an example's size. At 0, large examples go first regardless of
# direction; at 1, only direction counts, and the small examples that could fill the last gaps are used up early.
_SIZE_DAMPING = 0.8


class Limits(NamedTuple):
    """Capacity limits of one packed sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


def pack_examples(
    examples: DataFrame, limits: Limits = Limits(), pool_size: int = 2048
) -> DataFrame:
    """Assign each example a ``sequence_id`` and a token ``offset`` within that sequence, contiguous from 0.

    An example consumes its ``length``, one segment and its ``loss_tokens``. Examples are ordered by a hash of
    their columns and split into pools of exactly ``pool_size``, which are packed independently: task memory is
    bounded, and the result does not depend on partitioning. Sequence ids are unique but not consecutive.

    A null or negative demand counts as 0. An example that exceeds a limit by itself is kept with a null
    sequence; use :func:`quayside.llm.tokens.tokenize_and_chunk` to split long ones first. Duplicate rows are all
    packed, and ties go to the earlier example in hash order. An empty table gives an empty result. Input columns
    named ``sequence_id`` or ``offset`` are replaced.
    """
    if min(*limits, pool_size) < 1:
        raise ValueError("Limits and the pool size must be positive")
    demands = {
        name: F.greatest(F.col(name).cast("long"), F.lit(0))
        for name in ("length", "loss_tokens")
    }
    hashed = checkpoint(
        wrap_row(examples, **demands).withColumn(
            "hash", F.xxhash64(F.col("row").cast("string"))
        )
    )
    numbered = add_row_number(hashed, "hash")
    release_checkpoints(hashed)

    def pack(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        sequences, offsets = pack_pool(
            pool["length"].to_numpy(), pool["loss_tokens"].to_numpy(), limits
        )
        is_oversized = sequences < 0
        base_id = pool["number"][0].as_py()
        assignments = {"sequence_id": base_id + sequences, "offset": offsets}
        return pa.table(
            {
                "row": pool["row"],
                **{
                    name: pa.array(values, mask=is_oversized)
                    for name, values in assignments.items()
                },
            }
        )

    schema = (
        StructType([numbered.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    pools = numbered.withColumn("pool", F.expr(f"number DIV {pool_size:d}")).groupBy(
        "pool"
    )
    return unwrap_row(pools.applyInArrow(pack, schema), "sequence_id", "offset")


def pack_pool(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: Limits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence index and offset of each example in a pool, or -1 if it exceeds a limit."""
    capacity = np.array(limits, float)
    demands = np.stack([lengths, np.ones(len(lengths)), loss_tokens])
    relative_demands = demands / capacity[:, None]
    pending = (relative_demands <= 1).all(axis=0)

    def compute_weighted_demands() -> np.ndarray:
        """Weight the demands so that the scarcest resource across the pending examples dominates."""
        scarcity = (relative_demands @ pending) ** 3
        return (
            relative_demands
            * (scarcity / capacity)[:, None]
            / (scarcity @ relative_demands**2) ** (_SIZE_DAMPING / 2)
        )

    sequences = np.full(len(lengths), -1)
    offsets = np.full(len(lengths), -1)
    sequence = -1
    remaining = np.zeros(3)
    weighted = None
    for _ in range(pending.sum()):
        fits = pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
        if remaining[1] < 1 or not fits.any():
            sequence = sequence + 1
            remaining = capacity
            fits = pending
            weighted = compute_weighted_demands()
        best = np.where(fits, remaining @ weighted, -1).argmax()
        sequences[best], offsets[best], pending[best] = (
            sequence,
            limits.tokens - remaining[0],
            False,
        )
        remaining = remaining - demands[:, best]
    return sequences, offsets


def assemble_sequences(
    packed: DataFrame,
    limits: Limits = Limits(),
    pad_id: int = 0,
    mask: str | None = None,
) -> DataFrame:
    """Build one row per sequence of packed token chunks, with ``input_ids``, ``segment_ids`` and ``loss_mask``.

    All three are ``limits.tokens`` long. Segment ids start at 1; padding is segment 0 and is excluded from the loss.
    A chunk's last ``loss_tokens`` ids count towards the loss, unless ``mask`` names a loss mask column with one
    byte per id.
    """

    def assemble(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("offset")
        lengths = chunks["length"].to_numpy()
        loss_tokens = chunks["loss_tokens"].to_numpy()

        def pad(values: np.ndarray, pad_value: int) -> pa.ListArray:
            row = np.pad(
                values, (0, limits.tokens - len(values)), constant_values=pad_value
            )
            return to_list_array(row, lengths_to_offsets([limits.tokens]))

        ids = np.frombuffer(b"".join(chunks["ids"].to_pylist()), TOKEN_ID_DTYPE)
        if mask:
            loss_mask = np.frombuffer(b"".join(chunks[mask].to_pylist()), bool)
        else:
            loss_mask = element_positions(lengths) >= np.repeat(
                lengths - loss_tokens, lengths
            )
        return pa.table(
            {
                "sequence_id": chunks["sequence_id"][:1],
                "input_ids": pad(ids.astype(np.int32), pad_id),
                "segment_ids": pad(parent_indices(lengths).astype(np.int32) + 1, 0),
                "loss_mask": pad(loss_mask, False),
            }
        )

    assigned = packed.select(
        "sequence_id",
        "offset",
        "length",
        "loss_tokens",
        "ids",
        *([mask] if mask else []),
    ).dropna()
    schema = "sequence_id BIGINT, input_ids ARRAY<INT>, segment_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>"
    return assigned.groupBy("sequence_id").applyInArrow(assemble, schema)
