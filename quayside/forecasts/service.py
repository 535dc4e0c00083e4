"""Fetch a forecast for each location from the weather API."""

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.forecasts.replies import parse_replies
from quayside.plans.writes import append_with_defaults
from quayside.session import checkpoint
from quayside.sources.web import HttpClientConfig, with_responses

# Query parameters that request only daily values in Celsius, and the name of the API key parameter.
DAILY_METRIC_PARAMS = "exclude=current,minutely,hourly,alerts&units=metric"
API_KEY_PARAMETER = "appid"


def build_forecast_query_string(lat: Column, lon: Column) -> Column:
    """Build a location's query string without the API key. The result is null if the coordinates are invalid."""
    formatted_coordinates = [
        coordinate.try_cast("decimal(9,6)").cast("string") for coordinate in (lat, lon)
    ]
    has_valid_coordinates = lat.between(-90, 90) & lon.between(-180, 180)
    return F.when(
        has_valid_coordinates,
        F.format_string(f"lat=%s&lon=%s&{DAILY_METRIC_PARAMS}", *formatted_coordinates),
    )


def fetch_forecasts(
    locations_df: DataFrame,
    endpoint: Column | str,
    api_key: str,
    table: str,
    client: HttpClientConfig = HttpClientConfig(),
) -> DataFrame:
    """Fetch one response per location, append it to ``table`` with its ``verdict``, and return the new rows.

    The table is the input to the forecast loads. Earlier responses are retained, so the last forecast remains
    available during an outage. ``endpoint`` is the API URL, or a column with one URL per location. The API key
    never appears in a stored or returned column.
    """
    query_string = build_forecast_query_string(F.col("lat"), F.col("lon"))
    requests_df = locations_df.select(
        F.xxhash64("location_id", F.lit(uuid4().hex)).alias("response_id"),
        "location_id",
        query_string.alias("request"),
        F.concat(F.lit(endpoint), F.lit("?"), query_string).alias("url"),
    )
    client = replace(
        client, secret_params={**client.secret_params, API_KEY_PARAMETER: api_key}
    )
    responses_df = checkpoint(
        parse_replies(with_responses(requests_df, client)).drop("daily")
    )
    append_with_defaults(responses_df, table, {})
    return responses_df


def classify_fetch_outcomes(responses_df: DataFrame) -> DataFrame:
    """Classify each location's request as ``no_request``, ``failed``, ``no_daily`` or ``ok``, with its day count."""
    outcome = (
        F.when(F.col("request").isNull(), "no_request")
        .when(F.col("verdict") == "http_error", "failed")
        .when(F.col("daily").isNull(), "no_daily")
        .otherwise("ok")
    )
    return parse_replies(responses_df).select(
        "location_id",
        "request",
        outcome.alias("outcome"),
        F.array_size("daily").alias("day_count"),
    )
