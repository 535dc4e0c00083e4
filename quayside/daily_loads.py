"""Single entry point for the five daily warehouse loads."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quayside.forecasts.jobs import merge_forecasts, refresh_forecasts
from quayside.names.lists import refresh_lists
from quayside.nps.replica import replicate_survey
from quayside.plans.runs import SUCCEEDED, run_jobs, get_run_status
from quayside.plans.writes import seed_table
from quayside.sheets.loads import load_integer_sheets
from quayside.sources.datasets import read_dataset
from quayside.sources.tables import create_literal_df, scan_table

LOG_TABLE = "load_log"

Reader = Callable[[str], DataFrame]


class Load(NamedTuple):
    table: str
    run: Callable[[Reader, str], object]


def _refresh_forecast(read_input: Reader, target: str) -> None:
    refresh_forecasts(read_input("forecast_responses"), target)


def _merge_forecast_history(read_input: Reader, target: str) -> None:
    seed_table(read_input("forecast_versions"), target)
    merge_forecasts(read_input("forecast_responses"), target)


def _refresh_names(read_input: Reader, target: str) -> None:
    refresh_lists(read_input("name_gender_files"), target)


def _refresh_sheets(read_input: Reader, target: str) -> None:
    load_integer_sheets(read_input("sheet_loads"), read_input("sheet_tabs"), target)


def _replicate_survey(read_input: Reader, target: str) -> None:
    seed_table(read_input("nps_responses"), target)
    replicate_survey(read_input("nps_source"), target)


LOADS = {
    "forecast_full_refresh": Load("forecast", _refresh_forecast),
    "forecast_incremental_merge": Load("forecast_history", _merge_forecast_history),
    "name_gender_refresh": Load("name_gender", _refresh_names),
    "sheet_table_refresh": Load("sheet_ints", _refresh_sheets),
    "nps_table_replicate": Load("nps", _replicate_survey),
}


def run_daily_loads(
    spark: SparkSession,
    data_dir: str,
    database: str,
    run_date: date,
    job_names: Sequence[str] = tuple(LOADS),
    retry_delay: float = 0,
) -> DataFrame:
    """Run the named loads from ``data_dir`` into ``database`` and return each one's status for ``run_date``.

    ``run_date`` only identifies the run; it does not filter the input. Loads run concurrently. A failed load is
    retried once and does not block the others, and loads that have already succeeded for the date are skipped.
    The two merge loads seed a missing target table from the historical data in ``data_dir``.
    """
    read_input = partial(read_dataset, spark, data_dir)
    log_table = f"{database}.{LOG_TABLE}"
    target_tables = {name: f"{database}.{LOADS[name].table}" for name in job_names}
    jobs = {
        name: partial(LOADS[name].run, read_input, target)
        for name, target in target_tables.items()
    }
    run_jobs(spark, jobs, run_date, log_table, retry_delay=retry_delay)

    status_rows = [
        (
            job,
            status,
            attempts,
            (
                scan_table(spark, target_tables[job]).count()
                if status == SUCCEEDED
                else None
            ),
        )
        for job, status, attempts in get_run_status(
            spark, run_date, log_table
        ).collect()
        if job in target_tables
    ]
    return create_literal_df(
        spark,
        sorted(status_rows),
        "job STRING, status STRING, attempts INT, target_rows BIGINT",
    )
