"""Date and time arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

Spark's ``date_trunc`` and ``timestampdiff`` convert ``timestamp_ntz`` values through the session time zone,
which shifts them near daylight saving transitions. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def day_of(timestamp: Column) -> Column:
    return timestamp.cast("date")


def period_of(timestamp: Column, grain: str) -> Column:
    """Truncate to the first day of the ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    return F.trunc(day_of(timestamp), grain)


def hour_of(timestamp: Column) -> Column:
    """Truncate to the start of the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(timestamp_literal("1970-01-01"), timestamp)


def epoch_to_date(seconds: Column, zone: Column | str = "UTC") -> Column:
    """Convert epoch seconds to the calendar date in time zone ``zone``."""
    utc_timestamp = timestamp_literal("1970-01-01") + seconds.cast("interval second")
    return day_of(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp))


def timestamp_literal(value: object) -> Column:
    """Build a ``timestamp_ntz`` literal from an ISO string or a naive ``datetime``."""
    return F.lit(str(value)).cast("timestamp_ntz")
