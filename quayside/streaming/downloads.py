"""Streaming jobs for downloaded documents: forecast responses and name lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.forecasts.jobs import HISTORY_LAYOUT, slim_replies
from quayside.forecasts.replies import (
    FORECAST_KEY,
    to_forecast_versions,
    filter_unusable_replies,
    filter_usable_replies,
)
from quayside.names.lists import (
    FIELDS,
    find_malformed_lines,
    parse_valid_lines,
    is_downloaded,
)
from quayside.session import cached
from quayside.streaming.batches import StreamConfig, append_batch, upsert_latest


def maintain_forecasts(
    responses: DataFrame, target: str, quarantine: str, stream_config: StreamConfig
) -> StreamingQuery:
    """Upsert the latest forecast per location and date, and quarantine unusable responses.

    The target is partitioned by ``forecast_date``, so a batch rewrites only the dates that it covers.
    """
    tiebreakers = ["response_id", "day_index"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(slim_replies(batch)) as batch_responses:
            append_batch(filter_unusable_replies(batch_responses), quarantine, batch_id)
            versions = to_forecast_versions(
                filter_usable_replies(batch_responses), also=tiebreakers
            )
            upsert_latest(
                versions,
                target,
                FORECAST_KEY,
                "created_date",
                tiebreakers,
                HISTORY_LAYOUT,
            )

    return stream_config.start(responses, process_batch)


def ingest_name_files(
    files: DataFrame, target: str, quarantine: str, stream_config: StreamConfig
) -> StreamingQuery:
    """Append each valid line exactly once, and quarantine malformed lines and failed downloads."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(
            parse_valid_lines(batch).select("file_id", "line_no", *FIELDS),
            target,
            batch_id,
        )
        malformed = find_malformed_lines(batch).withColumn(
            "reason", F.lit("field_count")
        )
        failed = batch.filter(~is_downloaded()).select(
            "file_id", "url", F.lit("download_failed").alias("reason")
        )
        append_batch(
            malformed.unionByName(failed, allowMissingColumns=True),
            quarantine,
            batch_id,
        )

    return stream_config.start(files, process_batch)
