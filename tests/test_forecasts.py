"""Tests for forecast response parsing and bias correction."""

import json
from datetime import date

import pytest

from quayside.forecasts import history
from quayside.forecasts.replies import parse_replies
from quayside.sources.datasets import SCHEMAS
from quayside.sources.tables import scan_table
from tests.support import at, as_multiset

FEBRUARY_7_EPOCH_SECONDS = 1675738800


def body(*day_temps):
    days = [
        {
            "dt": FEBRUARY_7_EPOCH_SECONDS + 86400 * n,
            "temp": {"day": t, "min": 0, "max": 9},
        }
        for n, t in enumerate(day_temps)
    ]
    return json.dumps({"daily": ["the current day", *days]})


@pytest.fixture(scope="module")
def responses(spark):
    # The truncated and incomplete response bodies are synthetic.
    api_responses = [
        (1, 200, body(1, 2)),
        (1, 200, body(3)),
        (1, 200, body(4)[:-1]),
        (1, 500, body(5)),
    ]
    api_responses += [(2, 200, body(6)), (2, 200, body()), (3, 200, body(7, None))]
    rows = [
        (n, location_id, at(f"2023-02-06 0{n}:00"), *response)
        for n, (location_id, *response) in enumerate(api_responses)
    ]
    return spark.createDataFrame(rows, SCHEMAS["forecast_responses"])


def temperatures(spark, table):
    return as_multiset(
        (row.location_id, row.forecast_date.day, row.day_temp)
        for row in scan_table(spark, table).collect()
    )


def test_classifies_responses_with_trailing_text_duplicate_keys_or_double_encoded_json(
    spark,
):
    # Synthetic response bodies that exercise parser edge cases.
    day_json = '{"dt": 1, "temp": {"day": 1, "min": 1, "max": 1}}'
    expected = {
        body(1) + '],"x":[1': "not_json",
        body(1) + '],"closed":true} <html>': "not_json",
        body(1) + ',{}],"values":[' + body(1): "not_json",
        body(1).replace('"the current day"', '{"dt":"x","a":1,"a":2}'): "ok",
        body(1).replace("the current day", r"\\\" \\"): "ok",
        json.dumps({"daily": [0, day_json]}): "bad_day",
        json.dumps({"daily": f"[0, {day_json}]"}): "no_daily",
        json.dumps({"daily": {"dt": 1}}): "no_daily",
    }
    responses_df = spark.createDataFrame(
        [(200, text) for text in expected], "http_status INT, body STRING"
    )
    assert (
        dict(parse_replies(responses_df).select("body", "verdict").collect())
        == expected
    )


def test_fitted_correction_recovers_final_forecast(spark):
    day = date(2024, 1, 3)
    early_rows = [
        (location_id, day, float(location_id), None, None, at("2024-01-01"))
        for location_id in range(4)
    ]
    final_rows = [
        (location_id, day, 2.0 * location_id + 1, None, None, at("2024-01-03"))
        for location_id in range(4)
    ]
    versions_df = spark.createDataFrame(
        early_rows + final_rows, SCHEMAS["forecast_versions"]
    )
    corrected_rows = history.apply_corrections(
        versions_df, history.fit_corrections(versions_df)
    ).collect()
    assert len(corrected_rows) == 8
    assert all(
        row.corrected_temp == pytest.approx(2 * row.location_id + 1)
        for row in corrected_rows
    )
