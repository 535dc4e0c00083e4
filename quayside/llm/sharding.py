"""Partition an ordered table into contiguous shards, minimising the size of the largest shard.

A capacity is feasible if greedily filling shards in order stays within the shard count. Binary search finds the
minimum feasible capacity. Rather than collecting every group, the search uses the totals of *ranges* of groups
and assumes a range can be cut anywhere, which gives a lower bound on the capacity. Ranges that contain a cut are
then split by another aggregation. Once all cuts fall on range boundaries, they are achievable and thus optimal.

All row processing uses native Spark operations; no Python runs on the executors.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import add_row_number, unwrap_row, wrap_row
from quayside.session import checkpoint, release_checkpoints

# The first aggregation produces up to 2 ** 12 ranges; each later one splits a range into up to 2 ** 8 + 1.
_INITIAL_BITS = 12
_SPLIT_BITS = 8


class _PositionRange(NamedTuple):
    """An inclusive range of positions, ``first`` to ``last``, and the total size of its groups."""

    first: int
    last: int
    size: int


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, position: Column, tiebreaker: Column
) -> DataFrame:
    """Add a ``shard`` (0 to ``num_shards - 1``) and a ``slot`` (consecutive from 0 within the shard) to each row.

    Rows with the same integer ``position`` form a group and share a shard. Use a hash of the group key for
    shuffled shards, or an id or timestamp to preserve order. Slots are ordered by ``position``, then ``tiebreaker``.

    A group too large for a balanced split gets its own shard, and the rest are balanced across the other
    shards. With fewer groups than shards, the trailing shards are empty. Null or negative sizes count as 0,
    and rows with a null position form the first group. Duplicate rows each get a slot. Empty input returns
    an empty result. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = F.greatest(size.cast("long"), F.lit(0))
    position = F.coalesce(position.cast("long"), F.lit(-(1 << 63)))
    sized_df = checkpoint(wrap_row(df, size=size, position=position, tie=tiebreaker))
    boundaries = _compute_shard_boundaries(sized_df, num_shards)
    sharded_df = add_row_number(sized_df, "position", "tie").withColumn(
        "shard", _interval(boundaries, list(map(F.lit, range(num_shards))))
    )
    release_checkpoints(sized_df)
    offsets_df = sharded_df.groupBy("shard").agg(F.min("number").alias("first"))
    slots_df = sharded_df.join(F.broadcast(offsets_df), "shard").withColumn(
        "slot", F.col("number") - F.col("first")
    )
    return unwrap_row(slots_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` to ``<output_dir>/shard=<n>`` as Parquet files sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _compute_shard_boundaries(sized_df: DataFrame, num_shards: int) -> list[int]:
    """Return the start position of each shard."""
    ranges = _collect_range_totals(
        sized_df, F.shiftright("position", 64 - _INITIAL_BITS)
    )
    while ranges:
        cumulative = _CumulativeRanges(ranges)
        capacity = cumulative.smallest_capacity(num_shards)
        ranges_to_split = cumulative.ranges_cut(capacity, num_shards)
        if not ranges_to_split and len(ranges) < num_shards:
            ranges_to_split = {
                pos_range for pos_range in ranges if pos_range.first < pos_range.last
            }
        if not ranges_to_split:
            return [
                ranges[index].first
                for index in cumulative.first_ranges(capacity, num_shards)
            ]
        # Cutting at group boundaries wastes space, so capacity will rise slightly. Probe higher values to save passes.
        for divisor in (256, 64, 16, 4):
            ranges_to_split |= cumulative.ranges_cut(
                capacity + cumulative.total // (divisor << _INITIAL_BITS), num_shards
            )
        ranges = sorted(
            {*ranges} - ranges_to_split
            | {*_split_ranges(sized_df, sorted(ranges_to_split))}
        )
    return []


class _CumulativeRanges:
    """Prefix sums of range sizes, used to search for shard boundaries."""

    def __init__(self, ranges: list[_PositionRange]):
        self.ranges = ranges
        self.borders = [0, *accumulate(pos_range.size for pos_range in ranges)]
        self.total = self.borders[-1]

    def greedy_cuts(self, capacity: int, num_shards: int) -> list[int]:
        """Return the cut offsets from greedily filling each shard to ``capacity``, with at least one group each."""
        cuts = [0]
        while len(cuts) <= num_shards and cuts[-1] < self.total:
            end = min(cuts[-1] + capacity, self.total)
            index = bisect_right(self.borders, end) - 1
            if end < self.total and self.ranges[index].first == self.ranges[index].last:
                end = self.borders[index + (self.borders[index] <= cuts[-1])]
            cuts.append(end)
        return cuts

    def smallest_capacity(self, num_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            return self.greedy_cuts(capacity, num_shards)[-1] == self.total

        return bisect_left(range(self.total + 1), True, key=is_feasible)

    def ranges_cut(self, capacity: int, num_shards: int) -> set[_PositionRange]:
        cut_locations = [
            (cut, bisect_right(self.borders, cut) - 1)
            for cut in self.greedy_cuts(capacity, num_shards)
        ]
        return {
            self.ranges[index]
            for cut, index in cut_locations
            if self.borders[index] != cut
        }

    def first_ranges(self, capacity: int, num_shards: int) -> list[int]:
        """Return the index of each shard's first range. While shards are unused, halve the largest splittable one."""
        cuts = self.greedy_cuts(capacity, num_shards)[1:-1]
        start_indices = [
            0,
            *(bisect_left(self.borders, cut) for cut in cuts),
            len(self.ranges),
        ]
        while len(start_indices) <= min(num_shards, len(self.ranges)):
            splittable = [
                (start, end)
                for start, end in pairwise(start_indices)
                if end - start > 1
            ]
            start, end = max(
                splittable,
                key=lambda shard: self.borders[shard[1]] - self.borders[shard[0]],
            )
            midpoint = (self.borders[start] + self.borders[end]) // 2
            start_indices = sorted(
                [
                    *start_indices,
                    bisect_left(self.borders, midpoint, start + 1, end - 1),
                ]
            )
        return start_indices[:-1]


def _split_ranges(
    sized_df: DataFrame, ranges: list[_PositionRange]
) -> list[_PositionRange]:
    def build_subrange_key(parent: _PositionRange) -> Column:
        shift = max((parent.last - parent.first).bit_length() - _SPLIT_BITS, 0)
        start = F.greatest(
            F.shiftleft(F.shiftright("position", shift), shift), F.lit(parent.first)
        )
        return F.when(F.col("position").between(parent.first, parent.last), start)

    return _collect_range_totals(
        sized_df,
        _interval(
            [parent.first for parent in ranges],
            [build_subrange_key(parent) for parent in ranges],
        ),
    )


def _collect_range_totals(
    sized_df: DataFrame, range_key: Column
) -> list[_PositionRange]:
    totals_df = sized_df.groupBy(range_key.alias("part")).agg(
        F.min("position"), F.max("position"), F.sum("size")
    )
    return sorted(
        _PositionRange(*row[1:]) for row in totals_df.collect() if row.part is not None
    )


def _interval(starts: list[int], values: list[Column]) -> Column:
    """Build a binary search expression that selects the value for the last start at or before ``position``."""
    if len(starts) <= 1:
        return values[0]
    mid = len(starts) // 2
    left = _interval(starts[:mid], values[:mid])
    right = _interval(starts[mid:], values[mid:])
    return F.when(F.col("position") < starts[mid], left).otherwise(right)
