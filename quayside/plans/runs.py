"""A persistent log of job attempts, so that a daily run can resume without repeating completed jobs."""

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from itertools import islice
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import releasing_checkpoints
from quayside.sources.tables import create_table, create_literal_df, scan_table

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = "run_date DATE, job STRING, attempt INT, status STRING, error STRING, ended_at TIMESTAMP_NTZ"
SUCCEEDED, FAILED = "succeeded", "failed"

Job = Callable[[], object]


def run_jobs(
    spark: SparkSession,
    jobs: Mapping[str, Job],
    run_date: date,
    log_table: str,
    retries: int = 1,
    retry_delay: float = 0,
    chained: bool = False,
) -> list[str]:
    """Run the jobs that have not yet succeeded for ``run_date``, and return the names of those that failed.

    A failed job is retried up to ``retries`` times, ``retry_delay`` seconds apart. By default, jobs run concurrently
    and fail independently; ``chained`` jobs run sequentially and stop at the first failure. Jobs must be
    idempotent: a job that is interrupted before its outcome is logged will run again.
    """
    create_table(spark, log_table, RUN_LOG_SCHEMA)
    history = {
        row.job: row for row in get_run_status(spark, run_date, log_table).collect()
    }
    pending_jobs = [
        name
        for name in jobs
        if name not in history or history[name].status != SUCCEEDED
    ]
    write_lock = Lock()

    def run_and_check_failed(name: str) -> bool:
        first_attempt = history[name].attempts + 1 if name in history else 1
        for attempt in range(first_attempt, first_attempt + retries + 1):
            time.sleep(retry_delay if attempt > first_attempt else 0)
            error = _run_and_capture_error(name, jobs[name])
            ended_at = datetime.now(UTC).replace(tzinfo=None).isoformat()
            entry = (
                run_date.isoformat(),
                name,
                attempt,
                FAILED if error else SUCCEEDED,
                error,
                ended_at,
            )
            with write_lock:
                create_literal_df(spark, [entry], RUN_LOG_SCHEMA).write.insertInto(
                    log_table
                )
            if not error:
                return False
        return True

    if chained:
        return list(islice(filter(run_and_check_failed, pending_jobs), 1))
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(run_and_check_failed), name
            )
            for name in pending_jobs
        }
    return [name for name, future in futures.items() if future.result()]


def get_run_status(spark: SparkSession, run_date: date, log_table: str) -> DataFrame:
    """Return the latest ``status`` and number of ``attempts`` for each ``job`` attempted for ``run_date``."""
    return (
        scan_table(spark, log_table)
        .filter(F.col("run_date") == run_date.isoformat())
        .groupBy("job")
        .agg(
            F.max_by("status", "attempt").alias("status"),
            F.max("attempt").alias("attempts"),
        )
    )


@releasing_checkpoints()
def _run_and_capture_error(name: str, job: Job) -> str | None:
    try:
        job()
    except Exception as error:
        log.warning("Job %s failed", name, exc_info=True)
        return f"{type(error).__name__}: {error}"
    return None
