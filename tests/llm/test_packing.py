"""Tests that chunks match the tokenizer output and packed sequences respect token, segment and loss token limits."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quayside.llm.packing import Limits, assemble_sequences, pack_pool, pack_examples
from quayside.llm.tokens import tokenize_and_chunk
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    vocabulary_path,
    with_conflicting_columns,
)
from tests.support import as_multiset


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_concatenated_chunks_match_full_text_token_ids(spark, name):
    rng = Random(1)
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  A\u0301 \u0301ΟΔΟΣ 12,5% we 'll a<|endoftext|>b\x1c c",
    ]
    texts += [prose(rng, 200, language) for language in ("en", "fr", "de") * 5]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    docs = with_conflicting_columns(documents(session, texts), "ids")
    ids_by_doc = defaultdict(list)
    for chunk in sorted(
        tokenize_and_chunk(docs, vocabulary_path(name), 2, 100).collect()
    ):
        assert (
            chunk.start == len(ids_by_doc[chunk.doc_id])
            and 0 < chunk.length == chunk.loss_tokens <= 100
        )
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert list(ids_by_doc.values()) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_packs_examples_with_complementary_loss_token_counts_together():
    """Packing by token count alone would group the four long answers, which would then need one sequence each."""
    lengths = np.array([50] * 8)
    loss_tokens = np.array([45] * 4 + [5] * 4)
    sequence_ids, _ = pack_pool(
        lengths, loss_tokens, Limits(tokens=100, segments=4, loss_tokens=50)
    )
    assert sorted(sequence_ids[:4]) == sorted(sequence_ids[4:]) == [0, 1, 2, 3]


@pytest.mark.parametrize(
    "limits", [Limits(512, 64, 512), Limits(512, 4, 512), Limits(512, 8, 200)]
)
def test_packing_respects_limits_with_near_optimal_sequence_count(
    hostile_spark, limits
):
    rng = Random(2)
    lengths = [rng.randint(1, 200) for _ in range(2000)]
    rows = [(i, length, rng.randint(0, length)) for i, length in enumerate(lengths)] + [
        (0, 60, 20)
    ] * 1000
    examples = hostile_spark.createDataFrame(
        rows, "id LONG, length LONG, loss_tokens LONG"
    )
    sequences = defaultdict(list)
    for row in (
        pack_examples(examples, limits, pool_size=1000).orderBy("offset").collect()
    ):
        assert row.offset == sum(segment[1] for segment in sequences[row.sequence_id])
        sequences[row.sequence_id].append(row[:3])
    loads = np.array(
        [
            np.sum(
                [(length, 1, loss_tokens) for _, length, loss_tokens in segments],
                axis=0,
            )
            for segments in sequences.values()
        ]
    )
    assert as_multiset(
        row for segments in sequences.values() for row in segments
    ) == as_multiset(rows)
    assert (loads <= limits).all()
    assert len(sequences) <= 1.05 * (loads.sum(axis=0) / limits).max()


def test_handles_null_and_oversized_examples_and_empty_input(spark):
    rows = [(None, None, None), (1, 11, 0), (2, 5, 6), (3, 10, 5)]
    examples = with_conflicting_columns(
        spark.createDataFrame(rows, "id LONG, length INT, loss_tokens INT"),
        "offset",
        "pool",
    )
    packed = pack_examples(examples, Limits(10, 2, 5))
    expected = [(None, 0, 10), (1, None, None), (2, None, None), (3, 0, 0)]
    assert as_multiset(packed.select("id", "sequence_id", "offset")) == as_multiset(
        expected
    )
    assert (
        pack_examples(
            tokenize_and_chunk(documents(spark, []), vocabulary_path(), 2, 10)
        ).collect()
        == []
    )


def test_loss_mask_covers_only_answer_tokens(spark):
    # The instructions are synthetic test data.
    rows = [(1, "say two words", "red car"), (None, None, "yes")]
    turns = spark.createDataFrame(rows, "id INT, ask STRING, say STRING")
    limits = Limits(10, 4, 10)
    tokenizer = Tokenizer.from_file(vocabulary_path())
    chunks = tokenize_and_chunk(
        turns, vocabulary_path(), 2, limits.tokens, key="id", text="say", prompt="ask"
    )
    [sequence] = assemble_sequences(
        pack_examples(chunks, limits), limits, pad_id=7
    ).collect()
    first_ids, second_ids = (
        tokenizer.encode(text).ids for text in ("say two words red car", "yes")
    )
    assert sequence.input_ids == [*first_ids, 2, *second_ids, 2, 7, 7]
    assert sequence.segment_ids == [1] * 6 + [2] * 2 + [0] * 2
    assert sequence.loss_mask == [False] * 3 + [True] * 5 + [False] * 2
