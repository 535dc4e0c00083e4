"""Tests for shard assignment against the optimum computed by dynamic programming."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.sharding import assign_shards, write_shards
from tests.llm.support import with_conflicting_columns
from tests.support import as_multiset, get_final_plan


def run_assign_shards(spark, rows, num_shards):
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "id LONG, bytes LONG, place LONG"),
        "Shard",
        "slot",
        "tie",
    )
    return assign_shards(df, num_shards, F.col("bytes"), F.col("place"), F.col("id"))


def optimal_max_shard_size(sizes, num_shards):
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            np.maximum(best[: end + 1], prefix_sums[end] - prefix_sums[: end + 1]).min()
            for end in range(len(best))
        ]
    return best[-1]


@pytest.mark.parametrize("bits", [12, 64], ids=["ids", "hashes"])
def test_shards_are_contiguous_and_optimal(hostile_spark, bits):
    rng = Random(bits)
    sort_keys = [rng.getrandbits(bits) - (1 << bits - 1) for _ in range(3000)]
    rows = [
        (i, int(rng.lognormvariate(5, 1)), rng.choice(sort_keys)) for i in range(6000)
    ]
    result = sorted(
        run_assign_shards(hostile_spark, rows, 17).collect(),
        key=lambda row: (row.place, row.id),
    )

    group_sizes = Counter()
    shard_sizes = Counter()
    slots = defaultdict(list)
    for row in result:
        group_sizes[row.place] += row.bytes
        shard_sizes[row.shard] += row.bytes
        slots[row.shard].append(row.slot)
    assert as_multiset(row[:3] for row in result) == as_multiset(rows)
    assert max(shard_sizes.values()) == optimal_max_shard_size(group_sizes.values(), 17)
    assert [row.shard for row in result] == sorted(row.shard for row in result)
    assert len({(row.place, row.shard) for row in result}) == len(group_sizes)
    assert slots == {shard: list(range(len(slots[shard]))) for shard in range(17)}


def test_skewed_key_gets_own_shard_and_other_shards_are_balanced(hostile_spark):
    rows = [(i, 1, i) for i in range(900)] + [(300, 1, 300)] * 1999
    result = run_assign_shards(hostile_spark, rows, 4)
    assert as_multiset(
        result.groupBy("shard").agg(F.count_distinct("slot"))
    ) == as_multiset([(0, 300), (1, 2000), (2, 300), (3, 299)])
    assert "Python" not in get_final_plan(result)


def test_equal_sized_groups_use_every_shard(spark):
    row_counts = Counter(
        row.shard
        for row in run_assign_shards(
            spark, [(i, 5, i) for i in range(50)], 40
        ).collect()
    )
    assert sorted(row_counts) == list(range(40)) and max(row_counts.values()) == 2


def test_handles_nulls_and_fewer_groups_than_shards(spark):
    rows = [(None, None, None), (1, 4, None), (2, -3, 7), (3, 9, 2**63 - 1)]
    expected = [(None, 0, 0), (1, 0, 1), (2, 1, 0), (3, 2, 0)]
    assert as_multiset(
        run_assign_shards(spark, rows, 5).select("id", "shard", "slot")
    ) == as_multiset(expected)
    assert run_assign_shards(spark, [], 5).collect() == []


def test_write_shards_partitions_output_by_shard(spark, workspace):
    result = run_assign_shards(spark, [(i, 1, i) for i in range(6)], 2).select(
        "id", "slot", "shard"
    )
    write_shards(result, workspace.path("shards"))
    assert as_multiset(
        spark.read.parquet(workspace.path("shards/shard=1"))
    ) == as_multiset([(3, 0), (4, 1), (5, 2)])
