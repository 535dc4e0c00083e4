"""Tests for the corpus queries on the sample tables."""

import re
from hashlib import sha256
from html import unescape
from zlib import crc32

import duckdb
import numpy as np
import pytest

from quayside.llm import queries, sql
from quayside.llm.__main__ import main
from tests.support import as_multiset


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.document_classes, sql.DOCUMENT_CLASSES),
        (queries.vector_classes, sql.VECTOR_CLASSES),
        (queries.archived_pages, sql.ARCHIVED_PAGES),
    ],
    ids=["documents", "embeddings", "pages"],
)
def test_exact_queries_match_reference_sql(spark, sample_dir, query, expected):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        result, expected = query(spark, sample_dir), connection.sql(expected)
        assert result.columns == expected.columns
        assert as_multiset(result) == as_multiset(expected.fetchall())


def test_plaintext_secrets_match_reference_regex_search(spark, sample_dir, texts):
    assignment_pattern = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    rows = queries.document_secrets(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        matches = [
            (match, kind, min_length)
            for kind, pattern, min_length in rules
            for match in re.finditer(pattern, texts[row.doc_id])
        ]
        spans = sorted(
            (
                (kind, *match.span())
                for match, kind, min_length in matches
                if len(match[1]) >= min_length
            ),
            key=lambda s: s[1],
        )
        assert row.spans == ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(row.spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_plaintext_secret_counts_and_hashes_on_edge_cases(spark, tmp_path):
    # The credentials are fake test values.
    expected = {
        None: [],
        "": [],
        f"token=abcde AKIA{'X' * 15} {'f' * 23}": [],
        "😀İ\0API_KEY' : 'a.b.c.": ["assign:3:21"],
        f"passwd=AKIA{'X' * 16}\n{'f' * 24}": [
            "assign:0:27",
            "access:7:27",
            "hex:28:52",
        ],
        f"AKIAAKIA{'1' * 24}": ["access:0:32", "hex:8:32"],
        "token=token: abcdef secret\t=abcdef": [],
        "token%3Dhidden secret=visible": ["assign:15:29"],
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id LONG, text STRING")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.document_secrets(spark, str(tmp_path)).collect())
    for row, spans in zip(rows, expected.values(), strict=True):
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (*counts, sha256(",".join(spans).encode()).hexdigest())


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    # The credentials are fake test values.
    text = f"password=short token = '{'a1' * 12}' secret%3Dhidden"
    spark.createDataFrame([(1, text)], "doc_id LONG, text STRING").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    [row] = queries.document_secrets(spark, str(tmp_path)).collect()
    plaintext_spans = "assign:15:48,hex:24:48"
    assert row[1:] == (
        1,
        0,
        1,
        sha256(plaintext_spans.encode()).hexdigest(),
        f"{plaintext_spans},encoded_assign:50:65",
    )


def test_identical_texts_are_assigned_to_same_shard(spark, sample_dir, texts):
    rows = queries.document_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert as_multiset(row[:3] for row in rows) == as_multiset(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert {row.shard for row in rows} == set(range(40))


def test_documents_are_packed_with_little_padding(spark, sample_dir, texts):
    chunks = queries.packed_documents(spark, sample_dir).collect()
    token_counts = {chunk.doc_id: chunk.doc_tokens for chunk in chunks}
    assert token_counts.keys() == texts.keys() and sum(token_counts.values()) == sum(
        chunk.length for chunk in chunks
    )
    assert sum(token_counts.values()) > 0.99 * 4096 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_conversations_are_packed_close_to_tightest_limit(spark, sample_dir):
    sequences = queries.packed_conversations(spark, sample_dir).collect()
    loads = [
        (np.count_nonzero(row.segment_ids), max(row.segment_ids), sum(row.loss_mask))
        for row in sequences
    ]
    utilization = np.array(loads) / queries.INSTRUCTION_LIMITS
    assert utilization.max() <= 1 and utilization.mean(axis=0).max() > 0.9


def test_quality_is_predicted_for_held_out_documents(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    rows = queries.document_quality(spark, sample_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.95
    )


def test_language_token_shares_match_targets(spark, sample_dir):
    languages = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.mixed_documents(spark, sample_dir).join(languages, "doc_id").collect()
    )
    total_tokens = sum(row.tokens for row in rows)
    for language, share in queries.LANGUAGE_TARGETS.items():
        expected_tokens = sum(
            row.rate * row.tokens for row in rows if row.lang == language
        )
        assert expected_tokens / total_tokens == pytest.approx(share, abs=0.02)


def test_cli_writes_article_text_for_each_page(spark, workspace, sample_dir):
    main(
        ["page-texts", "--data-dir", sample_dir, "--output", workspace.path("texts")],
        spark,
    )
    pages = queries.read_table(spark, sample_dir, "pages")
    for row in pages.join(
        spark.read.parquet(workspace.path("texts")), ["page_id", "url"], "left"
    ).collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text == "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        assert row.n_chars == len(row.text)
