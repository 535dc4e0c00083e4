"""Read tabs from a directory of exported workbooks or from a spreadsheet service."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.documents import parse_json_object
from quayside.operators.columns import with_column_no_pushdown
from quayside.operators.joins import lookup_join
from quayside.plans.writes import get_rejects_table_name, overwrite_table
from quayside.sheets.grids import grid_rows, with_grid_shape, fill_default_tab_titles
from quayside.sheets.loads import SheetTableSpec, load_sheets
from quayside.sources.datasets import SCHEMAS
from quayside.sources.web import HttpClientConfig, fetch_and_store_responses

_TAB_LIST_SCHEMA = (
    "sheets: ARRAY<STRUCT<properties: STRUCT<title: STRING, index: INT>>>"
)
_TAB_VALUES_SCHEMA = "values: ARRAY<ARRAY<STRING>>"


def write_workbook_files(tabs_df: DataFrame, output_dir: str) -> None:
    """Export tabs to a new directory as JSON Lines, one record per tab."""
    tabs_df.select("sheet_id", "tab", "tab_index", "grid").write.mode(
        "errorifexists"
    ).json(output_dir)


def read_workbook_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read exported tabs with their declared schema. A malformed record fails the job."""
    return spark.read.schema(SCHEMAS["sheet_tabs"]).json(input_dir, mode="FAILFAST")


def scan_sheet_tab(
    spark: SparkSession, input_dir: str, title: str | None = None
) -> DataFrame:
    """Read all rows of one tab per exported workbook: the exact match for ``title``, or the first tab by default."""
    tabs_df = read_workbook_files(spark, input_dir)
    if title is None:
        tab_rank = F.row_number().over(
            Window.partitionBy("sheet_id").orderBy("tab_index", "tab")
        )
        tabs_df = tabs_df.withColumn("place", tab_rank).filter(F.col("place") == 1)
    else:
        tabs_df = tabs_df.filter(F.col("tab") == title)
    return grid_rows(with_grid_shape(tabs_df)).select(
        "sheet_id", "row_no", "tab", "cells"
    )


@dataclass(frozen=True)
class SheetService:
    """URL templates for the endpoints of a spreadsheet service.

    ``listing`` takes ``{sheet_id}`` and must return ``{"sheets": [{"properties": {"title", "index"}}]}``.
    ``values`` also takes the quoted tab title as ``{range}`` and must return ``{"values": [[...]]}``.
    """

    listing: str
    values: str

    @classmethod
    def at(cls, base_url: str) -> "SheetService":
        """Create a service with the standard endpoints under ``base_url``."""
        return cls(
            f"{base_url}/{{sheet_id}}?fields=sheets.properties",
            f"{base_url}/{{sheet_id}}/values/{{range}}",
        )

    def listing_url(self, sheet_id: Column) -> Column:
        return _format_url(self.listing, sheet_id=sheet_id)

    def values_url(self, sheet_id: Column, title: Column) -> Column:
        quoted_title = F.format_string(
            "'%s'", F.replace(title, F.lit("'"), F.lit("''"))
        )
        return _format_url(self.values, sheet_id=sheet_id, range=quoted_title)


def download_tabs(
    loads_df: DataFrame,
    service: SheetService,
    access_token: str,
    target: str,
    http_config: HttpClientConfig = HttpClientConfig(),
) -> DataFrame:
    """Download the tabs referenced by the loads into ``target``, one row per tab, and return them ready for loading.

    Requests are deduplicated, so each workbook and tab is fetched once. Failed requests are written to
    ``<target>_rejects``.
    """
    return _fetch_tabs(loads_df, service, access_token, target, http_config)[1]


def sync_sheets(
    loads_df: DataFrame,
    service: SheetService,
    access_token: str,
    table_spec: SheetTableSpec,
    target: str,
    http_config: HttpClientConfig = HttpClientConfig(),
    audit_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Download each load's tab, stage it as CSV, and replace the load's rows in the target table.

    Failed loads are stored and returned as in :func:`quayside.sheets.loads.load_sheets`. If a workbook or tab cannot
    be fetched, its load is rejected as ``download_failed``, keeps its existing rows and ignores previously staged files.
    """
    loads_df, tabs_df = _fetch_tabs(
        loads_df, service, access_token, f"{target}_tabs", http_config
    )
    return load_sheets(
        loads_df, tabs_df, table_spec, target, f"{target}_export", audit_columns
    )


def _fetch_tabs(
    loads_df: DataFrame,
    service: SheetService,
    access_token: str,
    target: str,
    http_config: HttpClientConfig,
) -> tuple[DataFrame, DataFrame]:
    """Download tabs into ``target``. Return the loads (with resolved tab titles and any ``failure``) and the tabs."""
    http_config = replace(
        http_config,
        secret_headers={
            **http_config.secret_headers,
            "Authorization": f"Bearer {access_token}",
        },
    )

    def fetch_json(
        requests_df: DataFrame, url: Column, response_schema: str, table: str
    ) -> DataFrame:
        responses_df = fetch_and_store_responses(
            requests_df.withColumn("url", url), table, http_config
        )
        return with_column_no_pushdown(
            responses_df, "reply", parse_json_object(F.col("body"), response_schema)
        )

    def get_failed_requests(responses_df: DataFrame) -> DataFrame:
        reason = F.coalesce("error", F.lit("MalformedReply")).alias("reason")
        return responses_df.filter(F.col("reply").isNull()).select(
            "sheet_id", "tab", "url", "http_status", reason
        )

    sheet_id = F.col("sheet_id")
    join_keys = ["sheet_id", "tab"]
    listings_df = fetch_json(
        loads_df.select(sheet_id).distinct(),
        service.listing_url(sheet_id),
        _TAB_LIST_SCHEMA,
        f"{target}_listings",
    )
    available_tabs_df = listings_df.select(
        sheet_id, F.inline("reply.sheets.properties").alias("tab", "tab_index")
    )
    resolved_loads_df = fill_default_tab_titles(loads_df, available_tabs_df)
    requested_tabs_df = available_tabs_df.join(
        resolved_loads_df.select(*join_keys).distinct(), join_keys
    )
    values_df = fetch_json(
        requested_tabs_df,
        service.values_url(sheet_id, F.col("tab")),
        _TAB_VALUES_SCHEMA,
        f"{target}_values",
    )

    rejects_df = overwrite_table(
        get_failed_requests(values_df).unionByName(
            get_failed_requests(listings_df.withColumn("tab", F.lit(None)))
        ),
        get_rejects_table_name(target),
    )
    grid = F.coalesce("reply.values", F.array()).alias("grid")
    tabs_df = overwrite_table(
        values_df.filter(F.col("reply").isNotNull()).select(
            *join_keys, "tab_index", grid
        ),
        target,
    )

    failure_reason = F.lit("download_failed")
    resolved_loads_df = lookup_join(
        resolved_loads_df,
        rejects_df.filter("tab IS NULL").select(
            sheet_id, failure_reason.alias("no_book")
        ),
        join_keys[:1],
        "left",
    )
    resolved_loads_df = lookup_join(
        resolved_loads_df,
        rejects_df.select(*join_keys, failure_reason.alias("no_values")),
        join_keys,
        "left",
    )
    return (
        resolved_loads_df.withColumn(
            "failure", F.coalesce("no_book", "no_values")
        ).drop("no_book", "no_values"),
        tabs_df,
    )


def _format_url(template: str, **params: Column) -> Column:
    url = F.lit(template)
    for name, value in params.items():
        url = F.replace(
            url,
            F.lit(f"{{{name}}}"),
            F.replace(F.url_encode(value), F.lit("+"), F.lit("%20")),
        )
    return url
