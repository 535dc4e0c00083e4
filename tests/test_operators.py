"""Validate the generic operators against hand-computed results and reference implementations."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators import joins, sequences
from quayside.operators.components import connected_components
from quayside.operators.joins import bitmap_filtered_join, salted_join
from quayside.operators.merge import merge_latest, upsert_by_key
from quayside.sources.tables import create_literal_df
from tests.support import as_multiset, get_final_plan

SCHEMA = "key INT, value STRING, version INT"
TARGET_ROWS = [(1, "a", 1), (2, "b", 1), (3, "d", 5), (5, "z", 1), (None, "j", 1)]
INCOMING_ROWS = [
    (2, "c", 2),
    (3, "e", 2),
    (4, "f", 1),
    (4, "g", 2),
    (5, "i", 1),
    (None, "k", 2),
]

small = st.none() | st.integers(0, 2)
table_strategy = st.lists(
    st.tuples(small, st.none() | st.sampled_from("ab"), small), max_size=8
)


@pytest.mark.parametrize(
    ("null_safe", "kept"),
    [(False, [(1, "a", 1), (None, "j", 1)]), (True, [(1, "a", 1)])],
)
def test_upsert_inserts_all_staged_rows(spark, null_safe, kept):
    target_df = spark.createDataFrame(TARGET_ROWS, SCHEMA)
    staging_df = spark.createDataFrame(INCOMING_ROWS, SCHEMA)
    assert as_multiset(
        upsert_by_key(target_df, staging_df, ["key"], null_safe)
    ) == as_multiset(kept + INCOMING_ROWS)


def test_merge_keeps_latest_version_and_prefers_incoming_rows_on_ties(spark):
    target_df = spark.createDataFrame(TARGET_ROWS, SCHEMA)
    batch_df = spark.createDataFrame(INCOMING_ROWS, SCHEMA)
    expected = [
        (1, "a", 1),
        (2, "c", 2),
        (3, "d", 5),
        (4, "g", 2),
        (5, "i", 1),
        (None, "k", 2),
    ]
    assert as_multiset(
        merge_latest(target_df, batch_df, ["key"], "version")
    ) == as_multiset(expected)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(old=table_strategy, new=table_strategy)
def test_merge_and_null_safe_upsert_are_idempotent(spark, old, new):
    target_df = create_literal_df(spark, old, SCHEMA)
    batch_df = create_literal_df(spark, new, SCHEMA)
    merged_df = merge_latest(target_df, batch_df, ["key"], "version")
    upserted_df = upsert_by_key(target_df, batch_df, ["key"], True)
    assert as_multiset(
        merge_latest(merged_df, batch_df, ["key"], "version")
    ) == as_multiset(merged_df)
    assert as_multiset(
        upsert_by_key(upserted_df, batch_df, ["key"], True)
    ) == as_multiset(upserted_df)


@pytest.fixture(scope="module")
def histories(hostile_spark):
    """Build a skewed DataFrame where key 3 has half the rows and a run of null values longer than one slice."""
    row_id = F.col("id")
    return hostile_spark.range(6000).select(
        F.when(row_id < 3000, 3)
        .when(row_id > 3800, F.pmod(F.hash(row_id), F.lit(40)))
        .alias("key"),
        row_id.alias("step"),
        F.when(
            ~row_id.between(400, 2700) & (F.hash(row_id, F.lit(1)) > 0), row_id
        ).alias("value"),
    )


def test_sliced_windows_match_native_window_functions(histories):
    actual_df = sequences.with_window_columns(
        sequences.sort_into_slices(histories, ["key"], ["step"]),
        ["key"],
        number=sequences.row_number(),
        from_end=sequences.row_number_from_end(),
        total=sequences.sum_preceding("step"),
        before=sequences.lag_ignore_nulls("value"),
        after=sequences.lead_value("value"),
        first=sequences.first_value("value"),
        last=sequences.last_value("value"),
    )
    window = Window.partitionBy("key").orderBy("step")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected_df = histories.withColumns(
        {
            "number": F.row_number().over(window),
            "from_end": F.row_number().over(
                Window.partitionBy("key").orderBy(F.desc("step"))
            ),
            "total": F.zeroifnull(
                F.sum("step").over(window.rowsBetween(Window.unboundedPreceding, -1))
            ),
            "before": F.last("value", ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.lead("value").over(window),
            "first": F.first("value").over(unbounded_window),
            "last": F.last("value").over(unbounded_window),
        }
    )
    assert as_multiset(actual_df.select(*expected_df.columns)) == as_multiset(
        expected_df
    )


def test_sliced_windows_balance_rows_across_partitions(histories):
    sliced_df = sequences.sort_into_slices(histories, ["key"], ["step"])
    numbered_df = sequences.with_window_columns(
        sliced_df, ["key"], number=sequences.row_number()
    )
    partition_sizes = Counter(
        row.task
        for row in numbered_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert len(partition_sizes) == 7
    assert max(partition_sizes.values()) < 1.3 * 6000 / 7


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    chain_edges = [(node, node + 1) for node in range(1000)]
    star_edges = [(-1, -leaf) for leaf in range(2, 500)]
    random_edges = [
        (rng.randrange(5000, 5600), rng.randrange(5000, 5600)) for _ in range(300)
    ]
    edges = chain_edges + star_edges + random_edges + star_edges[:5] + [(9000, 9000)]

    expected = {}
    for a, b in edges:
        if a != b:
            members = expected.get(a, {a}) | expected.get(b, {b})
            expected.update(dict.fromkeys(members, members))
    actual = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a LONG, b LONG")
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(map(frozenset, expected.values())))
    )


def test_only_slice_boundary_keys_are_aggregated(histories):
    sliced_df = sequences.sort_into_slices(histories, ["key"], ["step"])
    plan = get_final_plan(
        sequences._compute_boundary_state(
            sliced_df, ["key"], {"number": sequences.row_number()}
        )
    )
    assert re.search(
        r"partial_count.*\n.*\n.*BroadcastHashJoin.* IN \(_first#\w+,_last", plan
    )


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_salted_join_matches_native_join(spark, how):
    left_df = spark.range(30).selectExpr("nullif(id % 6, 5) AS key", "id AS a")
    right_df = spark.range(900).selectExpr(
        "if(id < 800, id % 2, nullif(id % 4 + 4, 5)) AS key", "id AS b"
    )
    right_df = right_df.union(spark.range(2000).selectExpr("2 AS key", "id % 20 AS b"))
    assert as_multiset(salted_join(left_df, right_df, ["key"], how)) == as_multiset(
        left_df.join(right_df, "key", how)
    )


def test_salted_join_splits_key_skewed_on_both_sides_by_default(spark):
    left_df, right_df = (
        spark.range(10_000).selectExpr("id DIV 10000 AS key", f"xxhash64(id) AS {name}")
        for name in "ab"
    )
    by_partition = salted_join(left_df, right_df, ["key"]).groupBy(
        F.spark_partition_id()
    )
    partition_sizes = [
        count
        for _, count, _ in by_partition.agg(
            F.count("*"), F.expr("max(a ^ b)")
        ).collect()
    ]
    assert sum(partition_sizes) == 10**8 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bitmap_filtered_join_is_exact_despite_false_positives(spark, how, monkeypatch):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 2)
    df = spark.range(500).selectExpr("nullif(id % 400, 7) AS key", "id")
    lookup_df = spark.range(0, 300, 7).selectExpr(
        "nullif(id, 0) AS key", "-id AS value"
    )
    assert as_multiset(bitmap_filtered_join(df, lookup_df, "key", how)) == as_multiset(
        df.join(lookup_df, "key", how)
    )
