"""Strictly split CSV into records and fields, from either a string column or files of any size.

Quoted fields may contain line breaks, so a task that starts mid-file cannot know whether it starts inside quotes.
Each task therefore numbers the records in its byte range under both assumptions. One summary row per range then
resolves the actual start state, and only multiline records are shuffled for reassembly.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.session import checkpoint, setting

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# All quantifiers are possessive, so matching takes linear time and constant stack on fields of any length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_ANY_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+{_UNQUOTED_TEXT_PATTERN}'
_VALID_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"){_UNQUOTED_TEXT_PATTERN})'
_RECORD_PATTERN = (
    rf"\G(?:\r?\n)*+(?!\z)({_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*+)"
)
_VALID_RECORD_PATTERN = rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_ANY_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'

# Per-line parser state, computed for a range starting outside quotes and for one starting inside: whether the line
# starts inside quotes, whether it ends inside them, and the running count of records started in the range.
_PARSER_STATE_SCHEMA = "STRUCT<continues: BOOLEAN, open: BOOLEAN, records: BIGINT>"
_LINES_SCHEMA = (
    f"file STRING, size LONG, block LONG, line STRING, line_no LONG, outside {_PARSER_STATE_SCHEMA}, inside {_PARSER_STATE_SCHEMA}, "
    "bytes LONG"
)

# Spark's default open cost adds 4 MB to each file's size, which would launch a task for every few small files.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST = 1 << 15


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping record terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN))


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_VALID_FIELD_PATTERN})")
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_VALID_RECORD_PATTERN), raw_fields
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. Return null for an empty, unquoted field."""
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).when(field != "", field)


def read_records(spark: SparkSession, path: str, skip_bom: bool = False) -> DataFrame:
    """Read the files under ``path`` into one row per record, with ``file``, 1-based ``record_no`` and ``record``.

    Lines end in LF or CRLF, and empty lines are skipped. A leading byte order mark (BOM) is kept in the first record
    unless ``skip_bom`` is set. For a record with an unclosed quote, only the first line is returned, which is enough
    to reject it.
    """
    line = F.col("value")
    raw_lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"),
        line.alias("line"),
        ends_inside_quotes(line).alias("opens"),
        (~line.contains('"') | ends_inside_quotes(F.concat(F.lit('"'), line))).alias(
            "stays_open"
        ),
        line.isin("", "\r").alias("blank"),
    )
    with setting(spark, _OPEN_COST_SETTING, _OPEN_COST):
        lines_df = checkpoint(
            raw_lines_df.mapInArrow(_number_lines, _LINES_SCHEMA).withColumn(
                "kind", _classify_line()
            ),
            split_by="kind",
        )

    ranges_df = checkpoint(_resolve_range_states(lines_df.filter("kind = 'totals'")))
    parser_state = F.when(F.col("starts_inside"), F.col("inside")).otherwise(
        F.col("outside")
    )
    lines_df = lookup_join(lines_df, ranges_df, ["file", "block"]).withColumn(
        "standing", parser_state
    )
    lines_df = lines_df.select("*", "standing.*").withColumn(
        "record_no", F.col("earlier") + F.col("records")
    )
    if not skip_bom:
        # The text reader strips the BOM, so detect it as three bytes of the file that no line accounts for.
        had_bom = F.expr(
            "unread IN (2, 3) AND record_no = 1 AND NOT continues"
        ) & ~F.col("line").isin("", "\r")
        lines_df = lines_df.withColumn(
            "line",
            F.when(had_bom, F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")),
        )
    single_line_df = lines_df.filter("NOT continues AND NOT open").filter(
        ~F.col("line").isin("", "\r")
    )
    fragments_df = lines_df.filter(
        "kind != 'single' AND (continues OR open) AND NOT (continues AND record_no <=> never_closed)"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "line")))[
        "line"
    ]
    multiline_df = fragments_df.groupBy("file", "record_no").agg(
        F.array_join(sorted_lines, "\n").alias("line")
    )
    records_df = multiline_df.unionByName(single_line_df.select(*multiline_df.columns))
    record = F.when(
        F.col("line").endswith("\r"), F.left("line", F.length("line") - 1)
    ).otherwise(F.col("line"))
    return records_df.select("file", "record_no", record.alias("record"))


def _classify_line() -> Column:
    """Classify each line so that downstream steps can skip reading the lines they do not need.

    ``totals`` lines are enough to resolve the range states. A ``single`` line is never part of a multiline record,
    whatever its range's start state; all other lines are ``may_span``. A file's first range starts outside quotes.
    """
    may_span = F.expr(
        "outside.continues OR outside.open OR (block > 0 AND (inside.continues OR inside.open))"
    )
    return (
        F.when(F.isnotnull("bytes"), "totals")
        .when(may_span, "may_span")
        .otherwise("single")
    )


def _resolve_range_states(totals_df: DataFrame) -> DataFrame:
    """Resolve each byte range's initial quote state (``starts_inside``) and record offset (``earlier``).

    Also return two per-file values: ``never_closed``, the number of any record with an unclosed quote, and
    ``unread``, the bytes that no line accounts for, assuming every line has a terminator.
    """
    ranges_df = totals_df.groupBy("file", "size", "block").agg(
        F.sum("bytes").alias("bytes"),
        *(
            F.max_by(f"{start_state}.open", "line_no").alias(f"{start_state}_open")
            for start_state in ("outside", "inside")
        ),
        *(
            F.max(f"{start_state}.records").alias(f"{start_state}_records")
            for start_state in ("outside", "inside")
        ),
    )
    running_window = Window.partitionBy("file").orderBy("block")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A range preserves the quote state, toggles it, or resets it to a value independent of its start state.
    toggle_parity = (
        F.count_if(F.col("outside_open") & ~F.col("inside_open")).over(running_window)
        % 2
        == 1
    )
    reset_state = F.when(
        F.col("outside_open") == F.col("inside_open"),
        F.col("outside_open") != F.col("flipped"),
    )
    record_count = F.when(F.col("starts_inside"), F.col("inside_records")).otherwise(
        F.col("outside_records")
    )
    return (
        ranges_df.withColumn("flipped", toggle_parity)
        .withColumn(
            "ends_open",
            F.last(reset_state, ignorenulls=True).over(running_window).eqNullSafe(True)
            != F.col("flipped"),
        )
        .withColumn(
            "starts_inside", F.lag("ends_open", default=False).over(running_window)
        )
        .select(
            "file",
            "block",
            "starts_inside",
            (F.sum(record_count).over(running_window) - record_count).alias("earlier"),
            F.when(
                F.last("ends_open").over(file_window),
                F.sum(record_count).over(file_window),
            ).alias("never_closed"),
            (F.col("size") - F.sum("bytes").over(file_window)).alias("unread"),
        )
    )


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute line numbers and parser states, vectorized across all byte ranges in each batch.

    Only a batch's first range can continue from the previous batch. On the last line of each range in a batch,
    ``bytes`` holds the total size of that range's lines in the batch.
    """
    initial_state = {
        "line_no": 0,
        "outside": {"open": False, "records": 0},
        "inside": {"open": True, "records": 0},
    }
    last_row = {}
    for batch in filter(len, batches):
        if any(
            batch[name][0].as_py() != last_row.get(name) for name in ("file", "block")
        ):
            last_row = initial_state
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_numpy()
            for name in ("file", "block")
        )
        range_bounds = np.append(0, np.union1d(*run_ends))
        range_starts = np.repeat(range_bounds[:-1], np.diff(range_bounds))
        flags = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("opens", "stays_open", "blank")
        ]
        output = {name: batch[name] for name in ("file", "size", "block", "line")}
        output["line_no"] = (
            np.where(range_starts == 0, last_row["line_no"], 0)
            + 1
            + np.arange(len(range_starts))
            - range_starts
        )
        for start_state in ("outside", "inside"):
            prior_state = {
                name: np.where(range_starts == 0, last_row[start_state][name], value)
                for name, value in initial_state[start_state].items()
            }
            output[start_state] = _compute_parser_states(
                *flags, range_starts, prior_state
            )
        output["bytes"] = _count_range_bytes(batch["line"], range_bounds)
        output = pa.record_batch(output)
        [last_row] = output.drop_columns("line")[-1:].to_pylist()
        yield output


def _count_range_bytes(lines: pa.Array, range_bounds: np.ndarray) -> pa.Array:
    """Return each range's byte count, including line terminators, at its last line, and null elsewhere."""
    totals = np.zeros(len(lines), np.int64)
    totals[range_bounds[1:] - 1] = np.add.reduceat(
        pc.binary_length(lines).to_numpy() + 1, range_bounds[:-1], dtype=np.int64
    )
    return pa.array(totals, mask=totals == 0)


def _compute_parser_states(
    opens_quote: np.ndarray,
    stays_open: np.ndarray,
    is_blank: np.ndarray,
    range_starts: np.ndarray,
    prior_state: dict,
) -> pa.StructArray:
    """Compute each line's parser state by counting quote state toggles since the last reset.

    Like a range, a line preserves, toggles or resets the quote state. For each line, ``range_starts`` holds the index
    of its range's first line in this batch, and ``prior_state`` holds the parser state before that first line.
    """

    def cumsum_by_range(mask: np.ndarray) -> np.ndarray:
        running_total = np.cumsum(mask)
        return running_total - (running_total - mask)[range_starts]

    indices = np.arange(len(opens_quote))
    toggle_parity = cumsum_by_range(opens_quote & ~stays_open) % 2 == 1
    last_reset = np.maximum.accumulate(np.where(opens_quote == stays_open, indices, -1))
    is_open = (
        np.where(
            last_reset >= range_starts,
            (opens_quote ^ toggle_parity)[last_reset],
            prior_state["open"],
        )
        ^ toggle_parity
    )
    is_continuation = np.where(
        indices == range_starts, prior_state["open"], np.roll(is_open, 1)
    )
    record_counts = prior_state["records"] + cumsum_by_range(
        ~is_continuation & ~is_blank
    )
    return pa.record_batch(
        {"continues": is_continuation, "open": is_open, "records": record_counts}
    ).to_struct_array()
