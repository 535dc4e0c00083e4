"""Convert a table of chat turns into examples for :mod:`quayside.llm.packing`, with a role-based loss mask.

Turns are tokenized independently and assigned offsets by a distributed cumulative sum. They are only ever
collected per chunk, so conversations can be arbitrarily long.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tokens import TOKEN_ID_DTYPE, tokenize_and_chunk
from quayside.operators.sequences import (
    sort_into_slices,
    sum_preceding,
    with_window_columns,
)
from quayside.session import checkpoint, release_checkpoints


def tokenize_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Tokenize each conversation in ``turn`` order and split it into chunks of at most ``max_tokens`` tokens.

    A turn is encoded as ``<role>:``, its text and ``end_id``; the last two contribute to the loss if the role is in
    ``loss_roles``. Each chunk has the conversation ``key``, its ``start``, ``length``, ``loss_tokens`` count, ``ids``
    as little-endian uint32 values, and a ``mask`` with one byte per token, set to 1 where it contributes to the loss.

    Null text is treated as empty. A turn with a null role has no role prefix and is excluded from the loss. A null
    ``turn`` sorts first. Exact duplicates are dropped, while distinct turns with the same number are all kept and
    ordered by hash. Turns with a null key form one conversation. Text is never truncated, other columns are
    ignored, and empty input produces no chunks.
    """
    deduped_df = (
        turns_df.select(key, turn, role, text)
        .toDF("key", "turn", "role", "text")
        .distinct()
    )
    is_loss_role = F.col("role").isin(list(loss_roles)).alias("learnt")
    turn_key = F.struct(
        "key", "turn", F.xxhash64("role", "text").alias("tie"), is_loss_role
    ).alias("place")
    prefixed_df = deduped_df.select(
        turn_key, F.concat("role", F.lit(":")).alias("heading"), "text"
    )
    tokenized_df = tokenize_and_chunk(
        prefixed_df, tokenizer_path, end_id, max_tokens, key="place", prompt="heading"
    )
    tokenized_df = checkpoint(
        tokenized_df.select("place.*", "start", "length", "loss_tokens", "ids")
    )
    sorted_df = sort_into_slices(tokenized_df, ["key"], ["turn", "tie", "start"])
    release_checkpoints(tokenized_df)

    parts_df = _split_into_chunks(
        with_window_columns(sorted_df, ["key"], at=sum_preceding("length")), max_tokens
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("at", "ids", "mask"))).alias(
        "parts"
    )
    totals = (F.sum(name).alias(name) for name in ("length", "loss_tokens"))
    chunks_df = parts_df.groupBy("key", "start").agg(*totals, sorted_parts)
    return chunks_df.select(
        F.col("key").alias(key),
        "start",
        "length",
        "loss_tokens",
        _concat_binary_field("ids"),
        _concat_binary_field("mask"),
    )


def _split_into_chunks(spans_df: DataFrame, max_tokens: int) -> DataFrame:
    """Explode each token span into one row per chunk it overlaps, clipped to the chunk that begins at ``start``."""
    offset = F.col("at")
    end = F.col("at") + F.col("length")
    parts_df = spans_df.withColumn(
        "start",
        F.explode(F.sequence(offset - offset % max_tokens, end - 1, F.lit(max_tokens))),
    )
    part_start = F.greatest(offset, "start")
    part_end = F.least(end, F.col("start") + max_tokens)
    loss_start = F.when(F.col("learnt"), end - F.col("loss_tokens")).otherwise(end)
    loss_start = F.least(F.greatest(loss_start, part_start), part_end)
    return parts_df.select(
        *("key", "start", "at"),
        (part_end - part_start).alias("length"),
        (part_end - loss_start).alias("loss_tokens"),
        F.substring(
            "ids",
            (part_start - offset) * TOKEN_ID_DTYPE.itemsize + 1,
            (part_end - part_start) * TOKEN_ID_DTYPE.itemsize,
        ).alias("ids"),
        F.concat(
            _repeat_byte(0, loss_start - part_start),
            _repeat_byte(1, part_end - loss_start),
        ).alias("mask"),
    )


def _repeat_byte(byte: int, count: Column) -> Column:
    return F.repeat(F.lit(chr(byte)), count).cast("binary")


def _concat_binary_field(field: str) -> Column:
    return F.aggregate(
        f"parts.{field}", F.lit(b""), lambda acc, part: F.concat(acc, part)
    ).alias(field)
