"""Clean text cells and convert them to typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from quayside.functions.basics import bind_once
from quayside.functions.times import timestamp_literal

# Accepted input formats. Spark's casts alone would also accept "5d", "NaN" or "2024-1-2 junk".
INTEGER = r"[+-]?[0-9]++"
DECIMAL = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
BOOLEAN = r"(?i:true|false|t|f|1|0)"

_TYPE_PATTERNS = {
    BooleanType: BOOLEAN,
    IntegralType: INTEGER,
    FractionalType: DECIMAL,
    DateType: DATE,
    TimestampNTZType: TIMESTAMP,
}

# Fast path: for each time format, a regex for the inputs that a plain cast parses to the same value much faster.
_CASTABLE_TIME_FORMATS = {
    "yyyy-MM-dd HH:mm:ss": TIMESTAMP,
    "yyyy-MM-dd HH:mm:ss.SSSSSS": TIMESTAMP + r"\.[0-9]{6}",
    "yyyy-MM-dd HH:mm:ss[.SSSSSS]": TIMESTAMP + r"(?:\.[0-9]{6})?",
}


def parse_cell(
    text: Column, data_type: DataType, time_format: str | None = None
) -> Column:
    """Parse ``text`` as ``data_type``; return null if it is empty, malformed, out of range or too long.

    ``time_format`` is a Spark datetime pattern without a time zone and defaults to second precision. Values for
    a time-zone-aware timestamp type may end with a UTC offset, and are otherwise interpreted as UTC.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, VarcharType | CharType):
        return F.when(F.length(text) <= data_type.length, text)
    if isinstance(data_type, TimestampType) or (
        time_format and isinstance(data_type, TimestampNTZType)
    ):
        offset_format = F.lit(f"{time_format or 'yyyy-MM-dd HH:mm:ss'}[XXXXX][X]")
        utc_timestamp = F.try_to_timestamp(F.concat(text, F.lit("Z")), offset_format)
        if isinstance(data_type, TimestampType):
            return F.coalesce(utc_timestamp, F.try_to_timestamp(text, offset_format))
        seconds = F.unix_micros(utc_timestamp).cast("decimal(19,0)") / 1_000_000
        ntz_timestamp = timestamp_literal("1970-01-01") + seconds.cast(
            "interval second"
        )
        if time_format in _CASTABLE_TIME_FORMATS:
            return F.coalesce(
                _cast_if_matches(text, _CASTABLE_TIME_FORMATS[time_format], data_type),
                ntz_timestamp,
            )
        return ntz_timestamp
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return _cast_if_matches(text, pattern, data_type)
    raise TypeError(f"Cannot load text cells as {data_type.simpleString()}")


def first_invalid_column(raw_cells: Column, schema: StructType) -> Column:
    """Return the name of the first ``schema`` column that is null despite a non-empty value in ``raw_cells``."""
    return F.coalesce(
        *[
            F.when((F.get(raw_cells, position) != "") & F.col(name).isNull(), name)
            for position, name in enumerate(schema.names)
        ]
    )


def strip_currency(text: Column) -> Column:
    """Remove every dollar sign and comma: ``$1,200.50`` becomes ``1200.50``."""
    return F.replace(F.replace(text, F.lit("$")), F.lit(","))


def is_percentage(text: Column) -> Column:
    return text.endswith("%")


def percent_to_fraction(text: Column) -> Column:
    """Convert ``12.5%`` to 0.125; return null if the text is not numeric after trimming percent signs."""
    return parse_cell(F.btrim(text, F.lit("%")), DoubleType()) / 100


def to_csv_line(cells: Column) -> Column:
    """Format an array of non-null strings as a newline-terminated CSV record."""

    def quote_if_needed(cell: Column) -> Column:
        escaped = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike('[",\r\n]'), escaped).otherwise(cell)

    def terminate_record(record: Column) -> Column:
        # CSV readers skip empty lines, so a record with a single empty cell must be quoted.
        return F.concat(F.when(record == "", '""').otherwise(record), F.lit("\n"))

    return bind_once(
        F.array_join(F.transform(cells, quote_if_needed), ","), terminate_record
    )


def _cast_if_matches(text: Column, pattern: str, data_type: DataType) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
