"""Streaming jobs for sessions and session timestamps."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.channels.summary import SUMMARY_LAYOUT, merge_channel_summary
from quayside.channels.visits import (
    INACTIVITY_GAP,
    merge_partial_visits,
    build_partial_visits_from_sessions,
)
from quayside.functions.layout import PartitionLayout, by_hash
from quayside.functions.times import epoch_seconds, period_of
from quayside.operators.columns import drop_null_rows
from quayside.operators.joins import salted_join
from quayside.operators.merge import semi_join
from quayside.plans.staging import filter_partitions
from quayside.plans.writes import replace_partitions_by_move, get_or_create_target
from quayside.session import checkpoint, setting
from quayside.streaming.batches import (
    BATCH_ID,
    StreamConfig,
    append_batch,
    append_deduplicated,
    append_to_ledger,
    is_batch_merged,
    read_ledger_blocks,
    flag_new_rows,
    with_batch_id,
)

# Batches with at most this many timestamps pre-filter the static sessions table with a semi join.
_SMALL_BATCH_THRESHOLD = 50_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def match_sessions(
    sessions: DataFrame,
    times: DataFrame,
    target: str,
    stream_config: StreamConfig,
    num_blocks: int = 16,
) -> StreamingQuery:
    """Join sessions to timestamps and append each match exactly once, regardless of arrival order or delay.

    Both sides are stored in ``<target>_seen``, hashed by session id into ``num_blocks`` partitions. That number
    must not change for the life of the table. A batch scans only the partitions for its session ids, and joins
    only rows with those ids. Spark's stream-stream join would keep all history in executor state and process
    a heavily skewed session id in a single task.
    """
    ledger = f"{target}_seen"
    layout = by_hash("sessionid", num_blocks)
    combined_stream = drop_null_rows(sessions, "sessionid").unionByName(
        drop_null_rows(times), allowMissingColumns=True
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        is_first_batch = batch_id == 0
        ledger_blocks = read_ledger_blocks(batch, ledger, layout)
        previous_rows = ledger_blocks.filter(F.col(BATCH_ID) < batch_id).select(
            *batch.columns
        )
        flagged_rows = flag_new_rows(
            batch, semi_join(previous_rows, batch, ["sessionid"])
        )
        flagged_rows = checkpoint(
            flagged_rows.withColumn("_is_time", F.col("ts").isNotNull()),
            split_by="_is_time",
        )
        # After the first batch, new timestamps enter the join twice. Double the partitions to keep task size constant.
        with setting(
            spark,
            _SHUFFLE_PARTITIONS_KEY,
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)) * (1 if is_first_batch else 2),
        ):
            append_batch(
                _join_new_matches(flagged_rows, is_first_batch).select(*batch.columns),
                target,
                batch_id,
            )
        append_to_ledger(
            flagged_rows.filter(F.col("is_new")).select(*batch.columns),
            ledger,
            layout,
            batch_id,
            ledger_blocks,
        )

    return stream_config.start(combined_stream, process_batch)


def maintain_channel_summary(
    sessions: DataFrame,
    times: DataFrame,
    target: str,
    stream_config: StreamConfig,
    layout: PartitionLayout = SUMMARY_LAYOUT,
) -> StreamingQuery:
    """Incrementally update each user's first and last touch. ``times`` is a stream and ``sessions`` is a static table."""

    def process_batch(batch: DataFrame, _: int) -> None:
        merge_channel_summary(sessions, batch, target, layout)

    return stream_config.start(times, process_batch)


def maintain_visits(
    sessions: DataFrame,
    times: DataFrame,
    target: str,
    stream_config: StreamConfig,
    inactivity_gap: timedelta = INACTIVITY_GAP,
    grain: str = "month",
) -> StreamingQuery:
    """Incrementally update the visits table. ``times`` is a stream and ``sessions`` is a static table.

    A late touch can extend a visit or merge two visits. Visits are partitioned by the ``week`` or ``month`` in
    which they end. Each batch merges its touches with the visits in the affected partitions, and rewrites
    those partitions once. Previously seen timestamps are stored in ``<target>_seen``.
    """
    end_period = period_of(F.col("last_ts"), grain)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_times = append_deduplicated(
            drop_null_rows(batch), f"{target}_seen", batch_id, "ts"
        ).drop("day")
        batch_ranges = _get_padded_time_ranges(new_times, inactivity_gap, grain)
        is_small_batch = (
            sum(time_range.times for time_range in batch_ranges)
            <= _SMALL_BATCH_THRESHOLD
        )
        candidate_sessions = (
            semi_join(sessions, new_times, ["sessionid"])
            if is_small_batch
            else sessions
        )
        partial_visits = with_batch_id(
            build_partial_visits_from_sessions(
                candidate_sessions, new_times, inactivity_gap
            ),
            batch_id,
        ).withColumn("end_period", end_period)
        visits = get_or_create_target(partial_visits, target, "end_period")
        periods = _find_affected_periods(batch_ranges, visits)
        visits = filter_partitions(visits, "end_period", periods)
        if not periods or is_batch_merged(visits, batch_id):
            return
        merged_visits = merge_partial_visits(
            visits.unionByName(partial_visits),
            inactivity_gap,
            F.max(BATCH_ID).alias(BATCH_ID),
        )
        replace_partitions_by_move(
            merged_visits.withColumn("end_period", end_period),
            target,
            "end_period",
            periods,
        )

    return stream_config.start(times, process_batch)


def _join_new_matches(flagged_rows: DataFrame, is_first_batch: bool) -> DataFrame:
    """Join session rows to timestamps, returning only the pairs in which at least one side ``is_new``.

    New timestamps match both new and old session rows, while old timestamps match only new ones. Encoding this in
    the join key avoids generating a hot session's old pairs; a post-join filter would reprocess them in every batch.
    """
    is_time = F.col("_is_time")
    session_is_new_values = F.when(
        F.col("is_new") & F.lit(not is_first_batch), F.lit([True, False])
    ).otherwise(F.lit([True]))
    times = flagged_rows.filter(is_time).select(
        "sessionid", "ts", F.explode(session_is_new_values).alias("is_new")
    )
    return salted_join(
        flagged_rows.filter(~is_time).drop("ts"), times, ["sessionid", "is_new"]
    )


def _get_padded_time_ranges(
    times: DataFrame, inactivity_gap: timedelta, grain: str
) -> list[Row]:
    """Return each period's timestamp count, time range padded by ``inactivity_gap``, and ``earliest`` period in that range."""
    ts = F.col("ts")
    padded_start = ts - F.lit(inactivity_gap)
    padded_end = ts + F.lit(inactivity_gap)
    earliest_period = period_of(F.min(padded_start), grain).alias("earliest")
    return _collect_period_bounds(
        times,
        period_of(ts, grain),
        padded_start,
        padded_end,
        earliest_period,
        F.count("*").alias("times"),
    )


def _find_affected_periods(batch_ranges: list[Row], visits: DataFrame) -> set[date]:
    """Return the batch's periods plus any others whose visits overlap ``batch_ranges``. Only the others are scanned."""
    batch_periods = {incoming.period for incoming in batch_ranges}
    end_period = F.col("end_period")
    if not batch_periods:
        return batch_periods
    other_visits = visits.filter(
        (end_period >= min(incoming.earliest for incoming in batch_ranges))
        & ~end_period.isin(batch_periods)
    )
    stored_ranges = _collect_period_bounds(
        other_visits, end_period, F.col("first_ts"), F.col("last_ts")
    )
    overlapping_periods = {
        stored.period
        for stored in stored_ranges
        for incoming in batch_ranges
        if incoming.start <= stored.end and stored.start <= incoming.end
    }
    return batch_periods | overlapping_periods


def _collect_period_bounds(
    df: DataFrame, period: Column, start: Column, end: Column, *aggregates: Column
) -> list[Row]:
    """Collect one row per ``period`` with its minimum ``start`` and maximum ``end`` in epoch seconds, plus ``aggregates``."""
    bounds = [
        epoch_seconds(F.min(start)).alias("start"),
        epoch_seconds(F.max(end)).alias("end"),
    ]
    return df.groupBy(period.alias("period")).agg(*bounds, *aggregates).collect()
