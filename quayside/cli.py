"""Command-line interface. Run with ``quayside <command>`` or ``spark-submit quayside/__main__.py <command>``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from quayside.channels.summary import first_last_channels
from quayside.daily_loads import LOADS, run_daily_loads
from quayside.forecasts.jobs import (
    merge_forecasts,
    merge_new_forecasts,
    refresh_forecasts,
)
from quayside.forecasts.service import fetch_forecasts, classify_fetch_outcomes
from quayside.functions.layout import PartitionLayout, by_hash, by_id_block, by_value
from quayside.names.lists import FIELDS, download_lists, refresh_lists
from quayside.nps.daily import MIN_RESPONSES, build_checked_nps_spec, publish_daily_nps
from quayside.plans.checks import CheckFailedError
from quayside.plans.replication import replicate_table
from quayside.plans.runs import SUCCEEDED
from quayside.plans.summaries import (
    SummarySpec,
    build_summaries,
    build_summary,
    build_check_report,
)
from quayside.plans.writes import (
    full_refresh,
    merge_newest,
    get_rejects_table_name,
    replace_table,
    overwrite_table,
    upsert,
)
from quayside.reports import discover_reports, describe_reports
from quayside.session import build_session, releasing_checkpoints
from quayside.sheets.exports import export_tabs
from quayside.sheets.loads import SheetTableSpec, load_sheets
from quayside.sheets.workbooks import SheetService, download_tabs, sync_sheets
from quayside.sources.csv_files import stage_csv, staging_area
from quayside.sources.csv_validation import (
    EXPORT_DIALECT,
    CsvDialect,
    bulk_load,
    load_into,
)
from quayside.sources.jdbc import Database, jdbc_extract, jdbc_query
from quayside.sources.jdbc_writes import (
    jdbc_merge,
    jdbc_refresh,
    jdbc_swap,
    jdbc_upsert,
)
from quayside.sources.tables import (
    validate_table_name,
    create_literal_df,
    scan_table,
    get_table_location,
)
from quayside.sources.web import HttpClientConfig
from quayside.workspace import discarding_workspaces

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], bool]

_LAYOUTS = {"value": by_value, "ids": by_id_block, "hash": by_hash}
_CONNECTION_HELP = "a JSON file with the url and properties of a database"
_SCHEMA_HELP = "the columns to fill, by position, such as 'day DATE, n INT'"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 if it fully succeeded, otherwise 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    spark = spark or _session_with_metastore()
    try:
        with releasing_checkpoints():
            return 0 if args.command(spark, args) else 1
    except CheckFailedError as error:
        log.error("Nothing was published. %s", error)
        return 1


def _session_with_metastore() -> SparkSession:
    """Build a session backed by a Hive metastore so that tables persist after the process exits."""
    spark = build_session(settings={"spark.sql.catalogImplementation": "hive"})
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    if not (
        hadoop_conf.get("hive.metastore.uris")
        or hadoop_conf.get("javax.jdo.option.ConnectionURL")
    ):
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        log.warning(
            "No metastore is configured: the catalog lies in the working folder, and tables in %s",
            warehouse_dir,
        )
    return spark


def _daily_loads(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the daily loads, skipping those that have already succeeded for the run date."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {validate_table_name(args.database)}")
    status_df = run_daily_loads(
        spark, args.data_dir, args.database, args.run_date, args.jobs, args.retry_delay
    )
    status_df.show(truncate=False)
    return all(row.status == SUCCEEDED for row in status_df.collect())


def _replicate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Replicate a table into the warehouse via staged CSV, keeping the latest row per key."""
    if args.jdbc:
        source_df = jdbc_extract(spark, args.jdbc, args.source, args.split_by)
    else:
        source_df = _read_source(spark, args.source)
    options = {"resume": args.resume, "layout": args.layout}
    replicate_table(source_df, args.target, args.keys, args.order_by, **options)
    return True


def _extract(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Stage the result of a database query as headerless CSV, overwriting the previous extract."""
    staging_table = f"{staging_area(spark, args.staging_dir)}.{args.name}"
    stage_csv(
        jdbc_query(spark, args.jdbc, args.query, args.split_by),
        staging_table,
        replace=True,
    )
    log.info("The extract is in %s", get_table_location(spark, staging_table))
    return True


def _refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Replace all rows of a table, preserving its definition."""
    if args.jdbc:
        jdbc_refresh(_read_source(spark, args.source), args.jdbc, args.target)
    else:
        full_refresh(_read_source(spark, args.source), args.target)
    return True


def _upsert(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Upsert the source rows into a table by key."""
    if args.jdbc:
        jdbc_upsert(_read_source(spark, args.source), args.jdbc, args.target, args.keys)
    else:
        upsert(
            _read_source(spark, args.source), args.target, args.keys, layout=args.layout
        )
    return True


def _merge(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Merge the source rows into a table, keeping the latest row per key."""
    source_df = _read_source(spark, args.source)
    if args.jdbc:
        jdbc_merge(source_df, args.jdbc, args.target, args.keys, args.order_by)
    else:
        merge_newest(
            source_df, args.target, args.keys, args.order_by, layout=args.layout
        )
    return True


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Append a CSV export of any size to an existing table, loading nothing if any record is invalid."""
    dialect = EXPORT_DIALECT._replace(time_format=args.time_format)
    first_reject = load_into(
        spark, args.path, args.target, args.header, dialect
    ).first()
    if first_reject:
        log.error("Nothing was loaded: %s, record %d: %s", *first_reject)
    return not first_reject


def _bulk_load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load a directory of CSV files, replacing each file's previously loaded rows and rejecting malformed files."""
    options = {"header": args.header, "dialect": CsvDialect(args.time_format)}
    return _report_rejects(
        bulk_load(spark, args.path, args.schema, args.target, **options), args
    )


def _fetch_forecasts(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Fetch the forecast for each location and append the responses to a landing table."""
    locations_df = _read_source(spark, args.locations)
    api_key = args.key_file.read_text().strip()
    responses_df = fetch_forecasts(
        locations_df,
        args.endpoint,
        api_key,
        args.target,
        _build_http_client([args.endpoint]),
    )
    outcome_counts = dict(
        classify_fetch_outcomes(responses_df).groupBy("outcome").count().collect()
    )
    log.info("Locations by outcome: %s", outcome_counts)
    return outcome_counts.keys() <= {"ok", "no_request"}


def _load_forecasts(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Refresh the forecast table from stored API responses, or merge them into the history."""
    responses_df = _read_source(spark, args.replies)
    options = (args.zone, args.jdbc, args.rejects)
    if args.ledger:
        return _report_rejects(
            merge_new_forecasts(responses_df, args.target, args.ledger, *options), args
        )
    load_fn = merge_forecasts if args.merge else refresh_forecasts
    return _report_rejects(load_fn(responses_df, args.target, *options), args)


def _load_lists(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Download comma-separated lists and refresh a table from the latest valid download of each."""
    urls_df = create_literal_df(spark, [(url,) for url in args.urls], "url STRING")
    downloads_table = args.downloads or f"{args.target}_downloads"
    files_df = download_lists(
        urls_df, downloads_table, _build_http_client(args.urls), args.fields
    )
    rejects_df = refresh_lists(
        files_df, args.target, args.fields, args.jdbc, args.rejects
    )
    return _report_rejects(rejects_df, args)


def _sync_sheets(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Download the configured spreadsheet tabs, stage them as CSV and load them into a typed table."""
    loads_df, table_spec = _get_target_sheet_loads(spark, args)
    rejects_df = sync_sheets(
        loads_df,
        *_get_sheet_service_and_token(args),
        table_spec,
        args.target,
        _build_http_client([args.service]),
    )
    return _report_rejects(rejects_df, args)


def _download_sheets(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Download the configured spreadsheet tabs into a landing table as cell grids."""
    loads_df = _read_source(spark, args.loads)
    client = _build_http_client([args.service])
    download_tabs(loads_df, *_get_sheet_service_and_token(args), args.target, client)
    return _report_rejects(spark.table(get_rejects_table_name(args.target)), args)


def _export_sheets(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Clean each configured tab and export it as a CSV file."""
    export_tabs(
        _read_source(spark, args.loads),
        _read_source(spark, args.tabs),
        args.folder,
        args.rejects,
    )
    return _report_rejects(spark.table(args.rejects), args)


def _load_sheets(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load downloaded spreadsheet tabs into a typed table via staged CSV."""
    (loads_df, table_spec), tabs_df = _get_target_sheet_loads(
        spark, args
    ), _read_source(spark, args.tabs)
    return _report_rejects(
        load_sheets(
            loads_df, tabs_df, table_spec, args.target, f"{args.target}_export"
        ),
        args,
    )


def _daily_nps(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Upsert the daily Net Promoter Score into a summary table."""
    responses_df = _read_source(spark, args.source)
    if args.checked:
        build_summary(
            spark,
            build_checked_nps_spec(args.target, args.min_responses),
            responses=responses_df,
        )
    else:
        publish_daily_nps(responses_df, args.target)
    return True


def _channel_summary(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild the table of each user's first and last channel."""
    return _replace_target_table(
        first_last_channels(
            _read_source(spark, args.sessions), _read_source(spark, args.times)
        ),
        args,
    )


def _summary(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build the summary tables defined in JSON spec files."""
    specs = [SummarySpec.from_dict(_read_json(path)) for path in args.specs]
    if not args.dry_run:
        return not build_summaries(spark, specs)
    reports = [build_check_report(spark, spec) for spec in specs]
    for report in reports:
        report.show(truncate=False)
    return all(row.status == "passed" for report in reports for row in report.collect())


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Replace a table with the result of a query, unless the result is empty."""
    return _replace_target_table(spark.sql(args.query), args)


def _report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a report on a directory of input tables, and save it or show its first rows."""
    with discarding_workspaces(spark):
        report_df = discover_reports()[args.name](spark, args.data_dir)
        if args.target:
            overwrite_table(report_df, args.target)
        else:
            report_df.show()
    return True


def _read_source(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(source) if "/" in source else scan_table(spark, source)


def _read_json(path: Path) -> dict:
    return json.loads(path.read_text(encoding="utf-8"))


def _load_database_config(path: str) -> Database:
    return Database(**_read_json(Path(path)))


def _parse_layout(text: str) -> PartitionLayout:
    layout_type, key, *sizes = text.split(":")
    if layout_type not in _LAYOUTS:
        raise argparse.ArgumentTypeError(f"A layout is one of {', '.join(_LAYOUTS)}")
    return _LAYOUTS[layout_type](key, *map(int, sizes))


def _replace_target_table(df: DataFrame, args: argparse.Namespace) -> bool:
    if args.jdbc:
        jdbc_swap(df, args.jdbc, args.target)
    else:
        replace_table(df, args.target)
    return True


def _get_target_sheet_loads(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, SheetTableSpec]:
    loads_df = _read_source(spark, args.loads)
    table_spec = SheetTableSpec(
        args.schema, args.trim, args.strip_currency, tuple(args.percentages)
    )
    return (
        loads_df.filter(loads_df.target_table == args.target.rpartition(".")[2]),
        table_spec,
    )


def _get_sheet_service_and_token(args: argparse.Namespace) -> tuple[SheetService, str]:
    token = args.token_file.read_text().strip()
    if args.values:
        return SheetService(args.service, args.values), token
    return SheetService.at(args.service), token


def _build_http_client(urls: Sequence[str]) -> HttpClientConfig:
    """Build a client config that allows the schemes of ``urls``, since the user supplied them explicitly."""
    return HttpClientConfig(schemes=tuple(urlsplit(url).scheme for url in urls))


def _report_rejects(rejects_df: DataFrame, args: argparse.Namespace) -> bool:
    """Log any rejected inputs and return True. Rejects are expected and do not fail a load that published the rest."""
    if reject_count := rejects_df.count():
        log.warning(
            "%d inputs were refused; see %s",
            reject_count,
            args.rejects or get_rejects_table_name(args.target),
        )
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Load, check and publish warehouse tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *input_options: str, target: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, rejects=None)
        for option in input_options:
            subparser.add_argument(
                option, required=True, help="a table, or a path to Parquet files"
            )
        if target:
            subparser.add_argument("--target", required=True, help="the table to write")
        return subparser

    daily_loads_parser = add_command("daily-loads", _daily_loads, target=False)
    daily_loads_parser.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    daily_loads_parser.add_argument(
        "--database", required=True, help="database of the targets and the log"
    )
    daily_loads_parser.add_argument(
        "--run-date", required=True, type=date.fromisoformat
    )
    daily_loads_parser.add_argument(
        "--jobs", nargs="+", choices=list(LOADS), default=list(LOADS)
    )
    daily_loads_parser.add_argument(
        "--retry-delay", type=float, default=180, help="seconds before the one retry"
    )

    replicate_parser = add_command("replicate", _replicate, "--source")
    replicate_parser.add_argument(
        "--resume",
        action="store_true",
        help="load an export that the last run finished",
    )

    extract_parser = add_command("extract", _extract, target=False)
    extract_parser.add_argument(
        "--query", required=True, help="in the database's own SQL"
    )
    extract_parser.add_argument(
        "--staging-dir", required=True, help="folder on shared storage"
    )
    extract_parser.add_argument(
        "--name", default="extract", help="of the extract's folder in there"
    )
    for subparser in (replicate_parser, extract_parser):
        subparser.add_argument(
            "--jdbc",
            type=_load_database_config,
            required=subparser is extract_parser,
            help=f"of the source: {_CONNECTION_HELP}",
        )
        subparser.add_argument(
            "--split-by",
            help="integer, time or text column by which to read the database in parallel",
        )

    refresh_parser = add_command("refresh", _refresh, "--source")
    upsert_parser = add_command("upsert", _upsert, "--source")
    merge_parser = add_command("merge", _merge, "--source")
    for subparser in (replicate_parser, upsert_parser, merge_parser):
        subparser.add_argument("--keys", required=True, nargs="+")
        subparser.add_argument(
            "--layout",
            type=_parse_layout,
            help="value:KEY, ids:KEY[:PER_BLOCK] or hash:KEY[:BLOCKS]",
        )
    for subparser in (replicate_parser, merge_parser):
        subparser.add_argument(
            "--order-by", required=True, help="the column whose greatest value wins"
        )

    load_csv_parser = add_command("load-csv", _load_csv)
    bulk_load_parser = add_command("bulk-load", _bulk_load)
    bulk_load_parser.add_argument("--schema", required=True, help=_SCHEMA_HELP)
    for subparser, dialect in (
        (load_csv_parser, EXPORT_DIALECT),
        (bulk_load_parser, CsvDialect()),
    ):
        subparser.add_argument("path", help="a file or folder")
        subparser.add_argument(
            "--header", action="store_true", help="skip each file's first record"
        )
        subparser.add_argument(
            "--time-format",
            default=dialect.time_format,
            help="a Spark datetime pattern",
        )

    fetch_forecasts_parser = add_command(
        "fetch-forecasts", _fetch_forecasts, "--locations"
    )
    fetch_forecasts_parser.add_argument(
        "--endpoint", required=True, help="address of the weather service"
    )
    fetch_forecasts_parser.add_argument(
        "--key-file", required=True, type=Path, help="file that holds the access key"
    )

    load_forecasts_parser = add_command("load-forecasts", _load_forecasts, "--replies")
    load_forecasts_parser.add_argument(
        "--merge",
        action="store_true",
        help="keep the dates that the replies do not cover",
    )
    load_forecasts_parser.add_argument(
        "--ledger",
        help="table of the replies merged so far, which are skipped; implies --merge",
    )
    load_forecasts_parser.add_argument(
        "--zone", default="UTC", help="time zone in which to date the days"
    )

    load_lists_parser = add_command("load-lists", _load_lists)
    load_lists_parser.add_argument("urls", nargs="+")
    load_lists_parser.add_argument(
        "--fields", nargs="+", default=FIELDS, help="names of the columns"
    )
    load_lists_parser.add_argument(
        "--downloads",
        help="table that keeps the downloads; <target>_downloads by default",
    )
    for subparser in (load_forecasts_parser, load_lists_parser):
        subparser.add_argument(
            "--rejects",
            help="table that lists the refused inputs; <target>_rejects by default",
        )

    sync_sheets_parser = add_command("sync-sheets", _sync_sheets, "--loads")
    for subparser in (
        sync_sheets_parser,
        add_command("download-sheets", _download_sheets, "--loads"),
    ):
        subparser.add_argument(
            "--service",
            required=True,
            help="base address, or with --values that of a listing",
        )
        subparser.add_argument(
            "--values", help="address of a tab's cells, with {sheet_id} and {range}"
        )
        subparser.add_argument(
            "--token-file",
            required=True,
            type=Path,
            help="file that holds the access token",
        )
    for subparser in (
        sync_sheets_parser,
        add_command("load-sheets", _load_sheets, "--loads", "--tabs"),
    ):
        subparser.add_argument("--schema", required=True, help=_SCHEMA_HELP)
        subparser.add_argument(
            "--trim", action="store_true", help="remove outer spaces"
        )
        subparser.add_argument(
            "--strip-currency",
            action="store_true",
            help="remove dollar signs and commas",
        )
        subparser.add_argument(
            "--percentages",
            nargs="+",
            default=(),
            help="columns that may hold percentages",
        )
    export_sheets_parser = add_command(
        "export-sheets", _export_sheets, "--loads", "--tabs", target=False
    )
    export_sheets_parser.add_argument(
        "--folder", required=True, help="where each load's file goes"
    )
    export_sheets_parser.add_argument(
        "--rejects", required=True, help="table that lists the failed loads"
    )

    nps_parser = add_command("daily-nps", _daily_nps, "--source")
    nps_parser.add_argument(
        "--checked",
        action="store_true",
        help="use signed votes, and check row counts first",
    )
    nps_parser.add_argument("--min-responses", type=int, default=MIN_RESPONSES)

    channel_summary_parser = add_command(
        "channel-summary", _channel_summary, "--sessions", "--times"
    )
    rebuild_parser = add_command("rebuild", _rebuild)
    rebuild_parser.add_argument("--query", required=True)
    for subparser in (
        refresh_parser,
        upsert_parser,
        merge_parser,
        load_forecasts_parser,
        load_lists_parser,
        channel_summary_parser,
        rebuild_parser,
    ):
        subparser.add_argument(
            "--jdbc",
            type=_load_database_config,
            help=f"if the target is not Spark's: {_CONNECTION_HELP}",
        )

    summary_parser = add_command("summary", _summary, target=False)
    summary_parser.add_argument("specs", nargs="+", type=Path)
    summary_parser.add_argument(
        "--dry-run", action="store_true", help="only report how the checks would decide"
    )

    report_parser = add_command("report", _report, target=False)
    report_parser.epilog, report_parser.formatter_class = (
        f"reports:\n{describe_reports()}",
        argparse.RawDescriptionHelpFormatter,
    )
    report_parser.add_argument(
        "name",
        choices=list(discover_reports()),
        metavar="name",
        help="one of the reports below",
    )
    report_parser.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    report_parser.add_argument("--target", help="table to store the report in")
    return parser
