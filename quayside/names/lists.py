"""Download, validate and load two-column lists.

``files_df`` has one row per download: ``file_id``, ``url``, ``fetched_at``, ``http_status`` and ``body``. A
valid body is a header line followed by unquoted ``name,gender`` lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.basics import safe_divide
from quayside.operators.columns import with_column_no_pushdown
from quayside.operators.lines import (
    data_lines,
    field_count,
    first_bad_line,
    split_fields,
)
from quayside.operators.merge import semi_join, get_latest_per_key
from quayside.operators.sequences import (
    lead_value,
    sort_into_slices,
    lag_ignore_nulls,
    with_window_columns,
)
from quayside.plans.writes import (
    append_with_defaults,
    full_refresh,
    get_rejects_table_name,
    overwrite_table,
)
from quayside.session import checkpoint
from quayside.sources.jdbc import Database
from quayside.sources.jdbc_writes import jdbc_refresh
from quayside.sources.tables import scan_table
from quayside.sources.web import HTTP_OK, HttpClientConfig, fetch_text

FIELDS = ("name", "gender")


def is_downloaded() -> Column:
    return F.col("http_status").eqNullSafe(HTTP_OK) & F.col("body").isNotNull()


def is_loadable(fields: Sequence[str] = FIELDS) -> Column:
    """Return whether the download succeeded and every data line has the expected number of fields."""
    return is_downloaded() & (first_bad_line(F.col("body"), len(fields)) == 0)


def loadable(files_df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    return files_df.filter(is_loadable(fields))


def refused(files_df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return rejected downloads with a ``reason``: ``download_failed``, or ``field_count`` with a ``line_no``."""
    line_no = F.when(
        is_downloaded(), first_bad_line(F.col("body"), len(fields)).cast("int")
    )
    reason = F.when(F.col("line_no").isNull(), "download_failed").when(
        F.col("line_no") > 0, "field_count"
    )
    checked_df = with_column_no_pushdown(files_df, "line_no", line_no).withColumn(
        "reason", reason
    )
    return checked_df.filter(F.col("reason").isNotNull()).drop("body")


def parse_valid_lines(files_df: DataFrame) -> DataFrame:
    """Parse ``name`` and ``gender`` from every well-formed line, even in files that also have malformed lines."""
    lines_df = data_lines(files_df.filter(is_downloaded()))
    return split_fields(
        lines_df.filter(field_count(F.col("line")) == len(FIELDS)), FIELDS
    )


def find_malformed_lines(files_df: DataFrame) -> DataFrame:
    """Return the malformed lines that prevent downloaded files from loading, so the list's owner can fix them."""
    return (
        data_lines(files_df.filter(is_downloaded()))
        .select(
            "file_id",
            "line_no",
            "url",
            "line",
            field_count(F.col("line")).alias("field_count"),
        )
        .filter(F.col("field_count") != len(FIELDS))
    )


def get_current_lines(files_df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return the lines of the latest loadable file per URL, so a bad download never replaces the last valid list."""
    latest_df = get_latest_per_key(
        loadable(files_df, fields), ["url"], "fetched_at", ["file_id"]
    )
    return split_fields(data_lines(latest_df.select("url", "body")), fields)


def refresh_lists(
    files_df: DataFrame,
    target_table: str,
    fields: Sequence[str] = FIELDS,
    database: Database | None = None,
    rejects_table: str | None = None,
) -> DataFrame:
    """Fully refresh ``target_table``, in the Spark catalog or in ``database``, with the current lines.

    Rejected files are written to the Spark table ``rejects_table`` (default ``<target_table>_rejects``) and returned.
    """
    rejects_df = overwrite_table(
        refused(files_df, fields), rejects_table or get_rejects_table_name(target_table)
    )
    if database:
        jdbc_refresh(get_current_lines(files_df, fields), database, target_table)
    else:
        full_refresh(get_current_lines(files_df, fields), target_table)
    return rejects_df


def download_lists(
    urls_df: DataFrame,
    downloads_table: str,
    http_config: HttpClientConfig = HttpClientConfig(),
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Download each ``url`` once and append the result, with a ``loadable`` flag, to ``downloads_table``.

    Return the input for a refresh: the latest download and the latest loadable download for each URL in
    ``urls_df``. Retired URLs are excluded, and older bodies are not reprocessed.
    """
    derived_columns = {
        "file_id": F.xxhash64("url", "fetched_at"),
        "loadable": is_loadable(fields),
    }
    append_with_defaults(
        fetch_text(urls_df, http_config), downloads_table, derived_columns
    )
    history_df = scan_table(urls_df.sparkSession, downloads_table)
    metadata_df = semi_join(
        history_df.select("file_id", "url", "fetched_at", "loadable"), urls_df, ["url"]
    )
    latest_df = get_latest_per_key(metadata_df, ["url"], "fetched_at", ["file_id"])
    latest_loadable_df = get_latest_per_key(
        metadata_df.filter("loadable"), ["url"], "fetched_at", ["file_id"]
    )
    return semi_join(history_df, latest_df.union(latest_loadable_df), ["file_id"])


def normalise_lines(lines_df: DataFrame) -> DataFrame:
    """Trim both fields, lowercase the name, uppercase the gender, and keep only non-empty names marked F or M."""
    cleaned_df = lines_df.withColumns(
        {"name": F.lower(F.trim("name")), "gender": F.upper(F.trim("gender"))}
    )
    return cleaned_df.filter((F.col("name") != "") & F.col("gender").isin("F", "M"))


def build_gender_lookup(files_df: DataFrame) -> DataFrame:
    """Return one row per name in the current lists, with its gender counts and the number of lists containing it."""
    counts_df = (
        normalise_lines(get_current_lines(files_df))
        .groupBy("name")
        .agg(
            F.count_if(F.col("gender") == "F").alias("f_count"),
            F.count_if(F.col("gender") == "M").alias("m_count"),
            F.count_distinct("url").alias("list_count"),
        )
    )
    return counts_df.withColumn(
        "female_share",
        safe_divide(F.col("f_count"), F.col("f_count") + F.col("m_count")),
    )


def diff_list_versions(files_df: DataFrame) -> DataFrame:
    """Return the lines whose occurrence count differs between consecutive loadable files from the same URL.

    Only file metadata is sorted. Each body is then split once, and its lines count as the new side of its own
    diff and the old side of the next, which avoids a line-level self-join.
    """
    versions_df = checkpoint(loadable(files_df).select("url", "fetched_at", "file_id"))
    sorted_df = sort_into_slices(versions_df, ["url"], ["fetched_at", "file_id"])
    adjacent_df = with_window_columns(
        sorted_df,
        ["url"],
        before=lag_ignore_nulls("file_id"),
        after=lead_value("file_id"),
    )
    comparable_df = adjacent_df.filter(F.coalesce("before", "after").isNotNull())
    lines_df = data_lines(
        files_df.select("file_id", "body").join(checkpoint(comparable_df), "file_id")
    )

    def build_diff_side(new_id_col: str, old_id_col: str, is_new: bool) -> Column:
        return F.struct(
            F.col(new_id_col).alias("new"),
            F.col(old_id_col).alias("old"),
            F.lit(is_new).alias("is_new"),
        )

    diff_sides = F.array(
        build_diff_side("file_id", "before", True),
        build_diff_side("after", "file_id", False),
    )
    changes_df = (
        lines_df.select("url", "line", F.inline(diff_sides))
        .filter(F.col("new").isNotNull() & F.col("old").isNotNull())
        .groupBy(
            F.col("new").alias("file_id"),
            "line",
            "url",
            F.col("old").alias("previous_file_id"),
        )
        .agg(
            F.count_if(~F.col("is_new")).alias("old_count"),
            F.count_if("is_new").alias("new_count"),
        )
        .filter(F.col("old_count") != F.col("new_count"))
    )
    return split_fields(changes_df, FIELDS).select(
        "file_id", *FIELDS, "url", "previous_file_id", "old_count", "new_count"
    )
