"""Exactly-once table writes from micro-batches.

After a restart, Spark replays the last batch with the same id. Each write therefore is inherently idempotent,
overwrites that batch's partition, or is skipped if the table already contains the id. Batch ids are scoped
to a checkpoint, so a job's tables and its checkpoint must be kept or reset together.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.functions.layout import PartitionLayout
from quayside.operators.merge import get_latest_per_key
from quayside.plans.staging import (
    filter_partitions,
    get_partition_values,
    recover_table,
)
from quayside.plans.writes import (
    append_with_defaults,
    merge_into,
    get_or_create_target,
    replace_partitions,
)
from quayside.session import releasing_checkpoints
from quayside.sources.tables import scan_table

BATCH_ID = "batch_id"

# Number of batches between compactions of batch partitions or of a ledger block's small files.
FOLD_EVERY = 64


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval of a streaming query.

    Without an ``interval`` such as ``"5 minutes"``, the query processes all available input and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch of ``stream`` and its id."""
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(releasing_checkpoints()(process_batch)).start()


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, with a soft limit of ``bytes_per_batch`` per micro-batch."""
    options = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def append_batch(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Write ``rows`` to the batch's partition of ``table``, overwriting any earlier attempt, and return the stored rows.

    Earlier batches are compacted in tiers, so the partition count grows logarithmically with the batch count.
    """
    spark = rows.sparkSession
    _open_batch_table(rows, table)
    stored_ids = [
        int(row.partition.rpartition("=")[2])
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    ]
    if max(stored_ids, default=batch_id) > batch_id:
        raise RuntimeError(
            f"{table} is ahead of batch {batch_id}: it was filled under another checkpoint"
        )
    partition = f"PARTITION ({BATCH_ID} = {batch_id})"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition}")
    if batch_id in stored_ids:
        spark.sql(f"TRUNCATE TABLE {table} {partition}")
    spark.sql(f"INSERT INTO {table} {partition} SELECT * FROM {{rows}}", rows=rows)
    tier_size = 1
    while batch_id and batch_id % (tier_size * FOLD_EVERY) == 0:
        tier_size *= FOLD_EVERY
    _compact_partitions(
        spark,
        table,
        [
            stored_id
            for stored_id in stored_ids
            if batch_id - tier_size <= stored_id < batch_id
        ],
    )
    return spark.table(table).filter(F.col(BATCH_ID) == batch_id).drop(BATCH_ID)


def read_previous_batches(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Read the rows appended to ``table`` before ``batch_id``. ``rows`` provides the table's schema."""
    return (
        _open_batch_table(rows, table).filter(F.col(BATCH_ID) < batch_id).drop(BATCH_ID)
    )


def compact_batches(
    spark: SparkSession, table: str, order_by: str | None = None
) -> None:
    """Compact all batch partitions except the last into one, sorted by ``order_by``.

    Run this only while the stream is stopped. The last batch is excluded because it may be replayed.
    """
    recover_table(spark, table)
    _compact_partitions(
        spark,
        table,
        sorted(get_partition_values(scan_table(spark, table), BATCH_ID))[:-1],
        order_by,
    )


def read_ledger_blocks(
    rows: DataFrame, ledger: str, layout: PartitionLayout
) -> DataFrame:
    """Read the ledger blocks (partitions) that ``rows`` map to. Each row includes the id of the batch that wrote it."""
    rows = layout.applied(with_batch_id(rows, None))
    ledger_df = get_or_create_target(rows, ledger, layout.column)
    return filter_partitions(
        ledger_df,
        layout.column,
        get_partition_values(rows, layout.column) if ledger_df.inputFiles() else [],
    )


def append_to_ledger(
    rows: DataFrame,
    ledger: str,
    layout: PartitionLayout,
    batch_id: int,
    blocks: DataFrame | None = None,
) -> None:
    """Append a batch to a ledger idempotently, and periodically compact the blocks that have many files.

    Pass the batch's :func:`read_ledger_blocks` result as ``blocks``, if available, to avoid a scan of ``rows``.
    """
    if not is_batch_merged(
        read_ledger_blocks(rows, ledger, layout) if blocks is None else blocks, batch_id
    ):
        append_with_defaults(
            layout.applied(with_batch_id(rows, batch_id)), ledger, {}, layout
        )
    if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
        ledger_df = scan_table(rows.sparkSession, ledger)
        file_counts = Counter(
            path.split("/")[-2].rpartition("=")[2] for path in ledger_df.inputFiles()
        )
        fragmented_blocks = [
            int(block)
            for block, count in file_counts.items()
            if count > FOLD_EVERY // 2
        ]
        replace_partitions(
            filter_partitions(ledger_df, layout.column, fragmented_blocks),
            ledger,
            layout.column,
        )


def append_deduplicated(
    rows: DataFrame, table: str, batch_id: int, time_column: str
) -> DataFrame:
    """Deduplicate ``rows`` within and across batches, then append and return the new rows with a ``day`` column.

    Duplicates have the same timestamp, so only the batch's days are read. Parquet statistics let Spark skip the rest.
    """
    rows = rows.withColumn("day", F.col(time_column).cast("date"))
    previous_rows = read_previous_batches(rows, table, batch_id)
    seen_rows = filter_partitions(
        previous_rows, "day", get_partition_values(rows, "day") if batch_id > 0 else []
    )
    new_rows = flag_new_rows(rows, seen_rows).filter(F.col("is_new")).drop("is_new")
    return append_batch(new_rows.sortWithinPartitions("day"), table, batch_id)


def flag_new_rows(rows: DataFrame, seen_rows: DataFrame) -> DataFrame:
    """Return the null-safe distinct union of both inputs, with ``is_new`` set for rows not in ``seen_rows``."""
    combined = rows.withColumn("is_new", F.lit(True)).unionByName(
        seen_rows.withColumn("is_new", F.lit(False))
    )
    return combined.groupBy(*rows.columns).agg(F.bool_and("is_new").alias("is_new"))


def upsert_latest(
    batch: DataFrame,
    target: str,
    keys: Sequence[str],
    order_by: str,
    tiebreakers: Sequence[str],
    layout: PartitionLayout,
) -> None:
    """Upsert the latest version per key. Versions are ranked only by column values, so arrival order does not matter."""

    def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return get_latest_per_key(
            existing.unionByName(incoming), keys, order_by, tiebreakers
        )

    merge_into(batch, target, keys, merge_latest, layout)


def is_batch_merged(table: DataFrame, batch_id: int) -> bool:
    """Return whether the batch is already merged. Each row of ``table`` must record the last batch that changed it."""
    return not table.filter(F.col(BATCH_ID) == batch_id).isEmpty()


def with_batch_id(rows: DataFrame, batch_id: int | None) -> DataFrame:
    return rows.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))


def _compact_partitions(
    spark: SparkSession, table: str, batch_ids: list[int], order_by: str | None = None
) -> None:
    if len(batch_ids) > 1:
        compacted = with_batch_id(
            filter_partitions(scan_table(spark, table), BATCH_ID, batch_ids),
            max(batch_ids),
        )
        replace_partitions(
            compacted.orderBy(order_by) if order_by else compacted,
            table,
            BATCH_ID,
            clear=batch_ids,
        )


def _open_batch_table(rows: DataFrame, table: str) -> DataFrame:
    return get_or_create_target(with_batch_id(rows, None), table, partition_by=BATCH_ID)
