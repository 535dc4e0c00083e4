"""Parse and validate weather API responses.

A valid body is ``{"daily": [{"dt": <epoch seconds>, "temp": {"day": .., "min": .., "max": ..}}, ...]}``.
The first element is the current day rather than a forecast, so it is dropped regardless of its contents.
"""

from collections.abc import Sequence
from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.documents import parse_json_object, raw_json_elements
from quayside.functions.times import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS, epoch_to_date
from quayside.operators.columns import with_column_no_pushdown
from quayside.sources.web import HTTP_OK

DAY_FIELDS_DDL = "dt: BIGINT, temp: STRUCT<day: DOUBLE, min: DOUBLE, max: DOUBLE>"
TEMPERATURE_COLUMNS = ["day_temp", "min_temp", "max_temp"]
FORECAST_KEY = ["location_id", "forecast_date"]

# A response with no upcoming days is still valid: it means that no forecast is available.
_USABLE_VERDICTS = ("ok", "no_days")


def parse_replies(responses_df: DataFrame) -> DataFrame:
    """Add the parsed ``daily`` array and a validation ``verdict`` to rows with ``http_status`` and ``body``.

    The verdict is the first match among ``http_error``, ``not_json``, ``no_daily`` (the array is missing),
    ``no_days`` (no entries after the current day), ``bad_day`` (an upcoming day is incomplete) and ``ok``.
    """
    body, daily = F.col("body"), F.col("_reply.daily")
    parsed_body = F.coalesce(
        parse_json_object(body, f"daily: ARRAY<STRUCT<{DAY_FIELDS_DDL}>>"),
        _parse_with_type_mismatches(body),
    )
    verdict = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(F.col("_reply").isNull(), "not_json")
        .when(daily.isNull(), "no_daily")
        .when(F.size(daily) < 2, "no_days")
        .when(F.forall(coming_days(daily), _is_complete), "ok")
        .otherwise("bad_day")
    )
    parsed_df = with_column_no_pushdown(responses_df, "_reply", parsed_body)
    return parsed_df.withColumns({"daily": daily, "verdict": verdict}).drop("_reply")


def has_usable_verdict() -> Column:
    return F.col("verdict").isin(*_USABLE_VERDICTS)


def filter_usable_replies(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(has_usable_verdict())


def filter_unusable_replies(parsed_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation, including their body and verdict."""
    return parsed_df.filter(~has_usable_verdict()).drop("daily")


def coming_days(daily: Column) -> Column:
    """Return the ``daily`` array without its first element (the current day)."""
    return F.slice(daily, 2, F.array_size(daily))


def flatten_forecast(
    parsed_df: DataFrame, time_zone: Column | str = "UTC"
) -> DataFrame:
    """Explode ``daily`` into one row per upcoming day.

    The new columns are ``day_index`` (the position in the array), ``dt``, ``forecast_date`` (the date of
    ``dt`` in ``time_zone``) and the three temperature columns.
    """
    day = F.col("_day")
    exploded_df = parsed_df.select(
        "*", F.posexplode(coming_days(F.col("daily"))).alias("_index", "_day")
    )
    return exploded_df.withColumns(
        {
            "day_index": F.col("_index") + 1,
            "dt": day["dt"],
            "forecast_date": epoch_to_date(day["dt"], time_zone),
            "day_temp": day["temp"]["day"],
            "min_temp": day["temp"]["min"],
            "max_temp": day["temp"]["max"],
        }
    ).drop("daily", "_index", "_day")


def to_forecast_versions(
    parsed_df: DataFrame, time_zone: str = "UTC", also: Sequence[str] = ()
) -> DataFrame:
    """Convert the upcoming days to forecast history rows, using ``fetched_at`` as ``created_date``."""
    created_date = F.col("fetched_at").alias("created_date")
    return flatten_forecast(parsed_df, time_zone).select(
        *FORECAST_KEY, *TEMPERATURE_COLUMNS, created_date, *also
    )


def compute_local_dates(responses_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Compute each upcoming day's UTC and local date, falling back to UTC if the location has no valid IANA zone."""
    is_supported_zone = F.col("time_zone").isin(
        get_supported_time_zones(locations_df.sparkSession)
    )
    time_zones_df = locations_df.filter(is_supported_zone).select(
        "location_id", "time_zone"
    )
    joined_df = (
        filter_usable_replies(parse_replies(responses_df))
        .join(time_zones_df, "location_id", "left")
        .withColumn("zone_used", F.coalesce("time_zone", F.lit("UTC")))
    )
    return flatten_forecast(joined_df, F.col("zone_used")).select(
        "response_id",
        "day_index",
        "location_id",
        "zone_used",
        epoch_to_date(F.col("dt")).alias("utc_date"),
        F.col("forecast_date").alias("local_date"),
        "day_temp",
    )


def get_supported_time_zones(spark: SparkSession) -> list[str]:
    """Return the IANA time zone names that Spark supports. An unsupported name would fail the whole job."""
    java = spark.sparkContext._jvm.java
    jvm_zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return sorted(
        available_timezones().intersection(
            [*jvm_zone_ids, *java.time.ZoneId.SHORT_IDS.keySet()]
        )
    )


def _parse_with_type_mismatches(body: Column) -> Column:
    """Parse a JSON body, setting fields with the wrong type to null.

    This is several times slower than parsing with the declared schema, so it only runs as a fallback.
    """

    def parse_day(day_json: Column) -> Column:
        def parse_temperature(field_name: str) -> Column:
            return parse_json_object(day_json, f"temp: STRUCT<{field_name}: DOUBLE>")[
                "temp"
            ][field_name].alias(field_name)

        temperatures = F.struct(*map(parse_temperature, ("day", "min", "max"))).alias(
            "temp"
        )
        parsed_by_field = F.struct(
            parse_json_object(day_json, "dt: BIGINT")["dt"].alias("dt"), temperatures
        )
        return F.coalesce(parse_json_object(day_json, DAY_FIELDS_DDL), parsed_by_field)

    daily = F.transform(raw_json_elements(body, "daily"), parse_day)
    return F.when(
        parse_json_object(body, "daily: STRING").isNotNull(),
        F.struct(daily.alias("daily")),
    )


def _is_complete(day: Column) -> Column:
    temp = day["temp"]
    has_valid_dt = day["dt"].between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return (
        has_valid_dt
        & temp["day"].isNotNull()
        & temp["min"].isNotNull()
        & temp["max"].isNotNull()
    )
