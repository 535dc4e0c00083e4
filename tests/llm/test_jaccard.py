"""Tests for the Jaccard similarity join and clustering against a brute-force reference."""

import re
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import jaccard
from quayside.llm.graphs import link_classes
from quayside.llm.jaccard import drop_near_duplicates, jaccard_classes, jaccard_links
from quayside.llm.texts import compute_shingle_hashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import as_multiset


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_clusters(texts, width, percent):
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    components = find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_set), components[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def make_word_sequence(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aAb é\n\x00\x1f", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_counts(texts, width):
    assert compute_shingle_hashes(pa.array(texts), width)[1].tolist() == [
        len(shingles(text, width)) for text in texts
    ]


def test_clusters_match_brute_force_on_near_duplicates_and_edge_cases(hostile_spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "two words",
        "two\twords ",
    ]
    footer = prose(rng, 30)
    for _ in range(25):
        words = prose(rng, rng.choice([6, 20, 80, 300])).split()
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(words) + f"\n{footer}" * rng.randint(0, 1))
            for _ in range(rng.randint(0, 1 + len(words) // 25)):
                words[rng.randrange(len(words))] = prose(rng, 1)
    # Add a long transitive chain, then two boundary cases: 75/100 shared shingles meets the threshold, 74/99 does not.
    texts += [make_word_sequence(start, start + 60) for start in range(0, 300, 6)]
    texts += [
        make_word_sequence(1000, 1104),
        make_word_sequence(1000, 1079),
        make_word_sequence(2000, 2103),
        make_word_sequence(2000, 2078),
    ]
    rng.shuffle(texts)
    docs = with_conflicting_columns(
        documents(hostile_spark, texts), "n_shingles", "component_id", "set_id"
    )
    assert as_multiset(jaccard_classes(docs)) == as_multiset(
        brute_force_jaccard_clusters(texts, 5, 75)
    )


@pytest.mark.parametrize(("width", "percent"), [(1, 75), (2, 50)])
def test_clusters_match_brute_force_without_rare_shingles(spark, width, percent):
    rng = Random(2)
    vocabulary = "abcdefghijklmnop"[: 16 // width - width]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(3, 12))) for _ in range(300)
    ]
    expected = brute_force_jaccard_clusters(texts, width, percent)
    assert 30 < len({component for *_, component in expected}) < 280
    assert as_multiset(
        jaccard_classes(documents(spark, texts), width=width, percent=percent)
    ) == as_multiset(expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(3)
    words = make_word_sequence(0, 200).split()
    original_verify = jaccard._verified
    pair_counts = []
    edit_positions = [rng.randrange(200) for _ in range(1500)]
    texts = [
        " ".join([*words[:position], f"edit{i}", *words[position + 1 :]])
        for i, position in enumerate(edit_positions)
    ]
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    assert {
        row.component_id for row in jaccard_classes(documents(spark, texts)).collect()
    } == {0}
    assert sum(pair_counts) < 8 * len(texts)


def test_long_shared_passage_generates_no_candidate_pairs(spark, monkeypatch):
    """A shared passage makes up 80% of each text, so it appears in every prefix, but no pair meets the threshold."""
    texts = [
        f"{make_word_sequence(0, 84)} {make_word_sequence(start, start + 20)}"
        for start in range(100, 20_100, 20)
    ]
    original_checkpoint = jaccard.checkpoint
    posting_counts = []

    def checkpoint_spy(df):
        posting_counts.extend([df.count()] if "reach" in df.columns else [])
        return original_checkpoint(df)

    monkeypatch.setattr(jaccard, "checkpoint", checkpoint_spy)
    assert (
        jaccard_classes(documents(spark, texts)).filter("doc_id = component_id").count()
        == 1000
    )
    assert posting_counts == [0]


def test_links_include_all_similar_pairs_of_distinct_shingle_sets(spark):
    rng = Random(5)
    texts = [
        None,
        *(
            " ".join(rng.choices("abcdefghij", k=rng.randint(2, 12)))
            for _ in range(150)
        ),
    ]
    sets = [shingles(text, 1) for text in texts]
    canonical_ids = [
        i
        for i, shingle_set in enumerate(sets)
        if shingle_set and sets.index(shingle_set) == i
    ]
    pairs = [
        *combinations(canonical_ids, 2),
        *(
            (sets.index(shingle_set), i)
            for i, shingle_set in enumerate(sets)
            if sets.index(shingle_set) < i
        ),
    ]
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    ]
    assert as_multiset(jaccard_links(documents(spark, texts), width=1)) == as_multiset(
        p for p in overlaps if 4 * p[2] >= 3 * p[3]
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    base_text = make_word_sequence(0, 50)
    other_text = make_word_sequence(100, 150)
    rows = [
        (3, base_text),
        (2, f"{base_text} more"),
        (2, f"{base_text} more"),
        (None, base_text),
        (3, other_text),
        (None, "no key"),
    ]
    rows += [(7, None), (8, None), (9, ""), (9, "")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id LONG, text STRING"), "row_hash", "kept"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (2, f"{base_text} more"),
        (3, other_text),
        (None, "no key"),
        (7, None),
        (8, None),
        (9, ""),
    ]
    assert as_multiset(deduplicated.select("doc_id", "text")) == as_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_classes(documents(spark, [])).collect() == []


def test_connected_components_of_graph_too_large_for_one_task(spark):
    rng = Random(4)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, leaf) for leaf in range(1001, 1200)
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(150)
    ]
    labels = dict(
        link_classes(
            spark.createDataFrame(edges, "a LONG, b LONG"), links_per_task=150
        ).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert find_connected_components(labels, labels.items()) == expected
    assert len(set(labels.values())) == len(set(expected.values()))
