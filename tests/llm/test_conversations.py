"""Test that chunking and packing preserve turn order and loss masks. All conversations are synthetic."""

from collections import defaultdict
from random import Random

import numpy as np
from tokenizers import Tokenizer

from quayside.llm.conversations import tokenize_conversations
from quayside.llm.packing import Limits, assemble_sequences, pack_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    vocabulary_path,
    with_conflicting_columns,
)

SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"


def test_chunks_preserve_token_order_and_loss_mask(hostile_spark):
    rng = Random(1)
    tokenizer = Tokenizer.from_file(vocabulary_path())
    roles = ["user", "assistant", "system", None]
    turn_counts = {
        None: 3,
        0: 900,
        **{conv_id: rng.randint(1, 6) for conv_id in range(1, 30)},
    }
    rows = [
        (conv_id, turn or None, rng.choice(roles), prose(rng, rng.randint(0, 40)))
        for conv_id, num_turns in turn_counts.items()
        for turn in range(num_turns)
    ]
    rows += [(99, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    expected = defaultdict(list)
    actual = defaultdict(list)
    for conv_id, _, role, text in rows:
        prefix_ids, content_ids = (
            tokenizer.encode(part or "").ids for part in (role and f"{role}:", text)
        )
        expected[conv_id] += [(token, 0) for token in prefix_ids] + [
            (token, role == "assistant") for token in [*content_ids, 2]
        ]

    turns = hostile_spark.createDataFrame(
        rng.sample(rows, len(rows)) + rows[:50], SCHEMA
    ).coalesce(2)
    chunks = tokenize_conversations(
        with_conflicting_columns(turns, "at", "ids", "mask", "start", "place"),
        vocabulary_path(),
        2,
        64,
    )
    for chunk in sorted(chunks.collect(), key=lambda chunk: chunk.start):
        assert chunk.start == len(actual[chunk.conv_id]) and chunk.start % 64 == 0
        assert (
            sum(chunk.mask) == chunk.loss_tokens
            and len(chunk.mask) == chunk.length <= 64
        )
        actual[chunk.conv_id] += zip(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.mask, strict=True
        )
    assert actual == expected


def test_packed_loss_mask_includes_every_assistant_turn(spark):
    rows = [
        (1, 0, "user", "red"),
        (1, 1, "assistant", "car"),
        (1, 2, "user", "blue"),
        (1, 3, "assistant", "sky"),
    ]
    turns = spark.createDataFrame([*rows, (1, 3, "assistant", "sea")], SCHEMA)
    limits = Limits(22, 2, 6)
    packed = pack_examples(
        tokenize_conversations(turns, vocabulary_path(), 2, limits.tokens), limits
    )
    [sequence] = assemble_sequences(packed, limits, mask="mask").collect()
    user_mask = [False] * 4
    assistant_mask = [False, False, True, True]
    assert (
        sequence.loss_mask
        == user_mask
        + assistant_mask
        + user_mask
        + assistant_mask
        + assistant_mask
        + [False] * 2
    )
    assert sequence.segment_ids == [1] * 20 + [0] * 2


def test_empty_input_returns_no_rows(spark):
    assert (
        tokenize_conversations(
            spark.createDataFrame([], SCHEMA).coalesce(1), vocabulary_path(), 2, 8
        ).collect()
        == []
    )
