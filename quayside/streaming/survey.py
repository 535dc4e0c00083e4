"""Streaming jobs for survey responses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.layout import PartitionLayout
from quayside.functions.scores import pooled_nps, vote
from quayside.functions.times import hour_of
from quayside.nps.daily import SUMMARY_KEY, daily_nps, filter_dated_responses
from quayside.nps.replica import ANSWER_KEY, REPLICA_LAYOUT, VERSION, VERSION_TIES
from quayside.operators.merge import semi_join
from quayside.plans.writes import merge_into, get_or_create_target, upsert
from quayside.session import setting
from quayside.streaming.batches import (
    BATCH_ID,
    StreamConfig,
    append_batch,
    append_deduplicated,
    is_batch_merged,
    upsert_latest,
    with_batch_id,
)

DAILY_STATE_PARTITIONS = 4

# Deduplication key: rows that match on these columns are duplicate deliveries.
DELIVERY_COLUMNS = ["id", "created_at", "score", "received_at"]


def maintain_daily_nps(
    responses: DataFrame, target: str, stream_config: StreamConfig
) -> StreamingQuery:
    """Upsert the NPS for the days that each batch changes. The state store holds one small row per day."""

    def process_batch(changed_days: DataFrame, _: int) -> None:
        upsert(changed_days, target, SUMMARY_KEY, null_safe=True)

    # A query's shuffle partition count is fixed when it starts, and it commits one state store per partition.
    with setting(
        responses.sparkSession, "spark.sql.shuffle.partitions", DAILY_STATE_PARTITIONS
    ):
        return stream_config.start(daily_nps(responses), process_batch, mode="update")


def maintain_replica(
    copies: DataFrame,
    source: DataFrame,
    target: str,
    stream_config: StreamConfig,
    layout: PartitionLayout = REPLICA_LAYOUT,
) -> StreamingQuery:
    """Upsert the latest version of each response from two streams, preferring ``source`` on ties.

    The replica stores ``from_source`` so that the result does not depend on arrival order. It is
    partitioned by ``id_block`` so that a batch of recent responses rewrites only a few partitions.
    """
    versions = copies.withColumn("from_source", F.lit(False)).unionByName(
        source.withColumn("from_source", F.lit(True))
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        upsert_latest(
            batch, target, ANSWER_KEY, VERSION, ["from_source", *VERSION_TIES], layout
        )

    return stream_config.start(versions, process_batch)


def monitor_hourly_nps(
    responses: DataFrame,
    target: str,
    set_aside: str,
    stream_config: StreamConfig,
    allowance: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Maintain hourly ``on_time_rows``, ``late_rows`` and the ``nps`` of on-time rows from deduplicated responses.

    A row is late if it was received more than ``allowance`` after it was created. Late and undated rows are
    quarantined in the ``set_aside`` table. Previously seen deliveries are stored in ``<target>_seen``.
    """
    is_late = F.col("received_at") > F.col("created_at") + F.lit(allowance)
    reason = F.when(F.col("created_at").isNull(), "undated").when(is_late, "late")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = append_deduplicated(
            batch.select(*DELIVERY_COLUMNS), f"{target}_seen", batch_id, "received_at"
        )
        rejected_rows = (
            batch.withColumn("reason", reason)
            .filter(reason.isNotNull())
            .dropDuplicates(DELIVERY_COLUMNS)
        )
        append_batch(
            semi_join(
                rejected_rows,
                new_rows.filter(reason.isNotNull()),
                DELIVERY_COLUMNS,
                null_safe=True,
            ),
            set_aside,
            batch_id,
        )

        hourly_metrics = _aggregate_hourly_metrics(
            with_batch_id(
                filter_dated_responses(new_rows).select(
                    *_hourly_metric_columns(is_late)
                ),
                batch_id,
            )
        )
        if not is_batch_merged(get_or_create_target(hourly_metrics, target), batch_id):
            merge_into(
                hourly_metrics,
                target,
                ["hour_start"],
                lambda existing, incoming: _aggregate_hourly_metrics(
                    existing.unionByName(incoming)
                ),
            )

    return stream_config.start(responses, process_batch)


def _hourly_metric_columns(is_late: Column) -> list[Column]:
    """Return the columns for a response's hour and its contribution to that hour's metrics."""
    on_time_score = F.when(~is_late, F.col("score"))
    return [
        hour_of(F.col("created_at")).alias("hour_start"),
        (~is_late).cast("int").alias("on_time_rows"),
        is_late.cast("int").alias("late_rows"),
        on_time_score.isNotNull().cast("int").alias("scored"),
        vote(on_time_score).alias("votes"),
    ]


def _aggregate_hourly_metrics(partial_metrics: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in ("on_time_rows", "late_rows", "scored", "votes")
    ]
    return partial_metrics.groupBy("hour_start").agg(
        *sums, pooled_nps().alias("nps"), F.max(BATCH_ID).alias(BATCH_ID)
    )
