"""Ordered window functions for skewed keys with too many rows for one task.

A window partitioned by user sends all of a shared account's rows to one task. Here the table is
range-partitioned by key *and* sort order into slices of roughly equal size, so a hot key spans many
slices, regardless of how its timestamps are distributed. Windows are evaluated per key within each slice.
The state they need from other slices comes from a boundary table with at most two rows per slice::

    ordered = sort_into_slices(touches, ["userid"], ["ts", "sessionid"])
    numbered = with_window_columns(ordered, ["userid"], touch_no=row_number(), came_from=lag_ignore_nulls("channel"))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.session import checkpoint

SLICE_COL = "_slice"
POSITION_COL = "_position"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into a slice-local computation and cross-slice boundary state."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function over a key's rows in one slice."""
    summary: Column
    """A partial aggregate of those rows, used by other slices."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's boundary state from the key's partial aggregates; null if none is needed."""
    combine: Callable[[Column, Column], Column]
    """Combines the values of ``within`` and ``across`` into the final result."""


def sort_into_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort ``df`` for :func:`with_window_columns`. The result may be filtered before that call.

    Rows with equal key and sort values land in the same slice, so drop or aggregate duplicates first. The slices
    are checkpointed because their range boundaries are sampled and must be the same for every consumer.
    """
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return checkpoint(
        ordered.withColumns(
            {
                SLICE_COL: F.spark_partition_id(),
                POSITION_COL: F.monotonically_increasing_id(),
            }
        )
    )


def with_window_columns(
    sliced: DataFrame, keys: Sequence[str], **functions: SlicedWindowFunction
) -> DataFrame:
    """Add one column per window function, computed over each key's rows across all slices."""
    local_window = Window.partitionBy(*keys, SLICE_COL).orderBy(POSITION_COL)
    local_columns = {
        name: function.within(local_window) for name, function in functions.items()
    }
    local_results = _partition_by_slice(sliced).withColumns(local_columns)
    boundary_state = F.broadcast(_compute_boundary_state(sliced, keys, functions))
    final_columns = {
        name: function.combine(F.col(name), F.col(f"_across_{name}"))
        for name, function in functions.items()
    }
    return (
        lookup_join(
            local_results, boundary_state, [*keys, SLICE_COL], "left", null_safe=True
        )
        .withColumns(final_columns)
        .select(*local_results.columns)
    )


def _partition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice ID, since hashing could send several of a hot key's slices to one task.

    Each slice is stored as one file, so the file count gives the number of slices.
    """
    num_partitions = max(
        len(sliced.inputFiles()), sliced.sparkSession.sparkContext.defaultParallelism
    )
    return sliced.repartitionById(num_partitions, SLICE_COL)


def _compute_boundary_state(
    sliced: DataFrame, keys: Sequence[str], functions: dict[str, SlicedWindowFunction]
) -> DataFrame:
    """Return one row per slice for each key that spans multiple slices. Only a slice's first and last keys can."""
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE_COL)
    key_hash = F.xxhash64(*keys, SLICE_COL)
    boundary_keys = sliced.groupBy(SLICE_COL).agg(
        F.min_by(key_hash, POSITION_COL).alias("_first"),
        F.max_by(key_hash, POSITION_COL).alias("_last"),
    )
    return (
        sliced.join(F.broadcast(boundary_keys), SLICE_COL)
        .filter(key_hash.isin(F.col("_first"), F.col("_last")))
        .groupBy(*keys, SLICE_COL)
        .agg(*[function.summary.alias(name) for name, function in functions.items()])
        .select(
            *keys,
            SLICE_COL,
            F.count("*").over(_unbounded_frame(cross_slice_window)).alias("_slices"),
            *[
                function.across(F.col(name), cross_slice_window).alias(
                    f"_across_{name}"
                )
                for name, function in functions.items()
            ],
        )
        .filter(F.col("_slices") > 1)
    )


def row_number() -> SlicedWindowFunction:
    """Number each key's rows from 1, using 64-bit integers."""
    return SlicedWindowFunction(
        within=lambda window: F.row_number().over(window),
        summary=F.count("*"),
        across=lambda count, window: F.sum(count).over(_preceding_frame(window)),
        combine=_add_offset,
    )


def row_number_from_end() -> SlicedWindowFunction:
    """Number each key's rows in reverse order, starting with 1 for the last row."""
    return SlicedWindowFunction(
        within=lambda window: F.count("*").over(_unbounded_frame(window))
        - F.row_number().over(window)
        + 1,
        summary=F.count("*"),
        across=lambda count, window: F.sum(count).over(_unbounded_frame(window))
        - F.sum(count).over(window),
        combine=_add_offset,
    )


def sum_preceding(value: Column | str) -> SlicedWindowFunction:
    """Sum ``value`` over the key's preceding rows, returning 0 if there are none."""
    return SlicedWindowFunction(
        within=lambda window: F.zeroifnull(F.sum(value).over(_preceding_frame(window))),
        summary=F.sum(value),
        across=lambda subtotal, window: F.sum(subtotal).over(_preceding_frame(window)),
        combine=_add_offset,
    )


def lag_ignore_nulls(value: Column | str) -> SlicedWindowFunction:
    """Return the last non-null ``value`` in the key's preceding rows, for use as a lag or in an as-of join."""
    return SlicedWindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=F.max_by(value, F.when(F.isnotnull(value), F.col(POSITION_COL))),
        across=lambda latest, window: F.last(latest, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=F.coalesce,
    )


def lead_value(value: Column | str) -> SlicedWindowFunction:
    """Return ``value`` from the key's next row, or null for its last row."""
    return SlicedWindowFunction(
        within=lambda window: F.lead(_wrap_in_struct(value)).over(window),
        summary=F.min_by(_wrap_in_struct(value), POSITION_COL),
        across=lambda earliest, window: F.lead(earliest).over(window),
        combine=lambda own, other: F.coalesce(own, other)["value"],
    )


def first_value(value: Column | str) -> SlicedWindowFunction:
    """Return ``value`` from the key's first row, even if it is null."""
    return SlicedWindowFunction(
        within=lambda window: F.first(value).over(_unbounded_frame(window)),
        summary=F.min_by(_wrap_in_struct(value), POSITION_COL),
        across=lambda earliest, window: F.first(earliest).over(
            _unbounded_frame(window)
        ),
        combine=_prefer_boundary_value,
    )


def last_value(value: Column | str) -> SlicedWindowFunction:
    """Return ``value`` from the key's last row, even if it is null."""
    return SlicedWindowFunction(
        within=lambda window: F.last(value).over(_unbounded_frame(window)),
        summary=F.max_by(_wrap_in_struct(value), POSITION_COL),
        across=lambda latest, window: F.last(latest).over(_unbounded_frame(window)),
        combine=_prefer_boundary_value,
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _wrap_in_struct(value: Column | str) -> Column:
    """Wrap a value in a struct to distinguish a null value from a missing row."""
    return F.named_struct(F.lit("value"), value)


def _add_offset(own: Column, offset: Column) -> Column:
    return own + F.coalesce(offset, F.lit(0))


def _prefer_boundary_value(own: Column, other: Column) -> Column:
    return F.when(other.isNull(), own).otherwise(other["value"])
