"""Edge-case tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    TimestampNTZType,
)

from quayside.functions import cells, documents, scores, times
from tests.support import at


def evaluate(spark, expression, values, data_type="string"):
    """Apply a column expression and return a mapping from each input value to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return {
        row[0]: row[1]
        for row in df.select("value", expression(F.col("value"))).collect()
    }


@pytest.mark.parametrize(
    ("day", "by_counts", "by_sum"),
    [
        ([10, 9, 8, 6], 0.25, 0.25),
        ([7, 8], 0.0, None),
        ([10, None], 1.0, 0.5),
        ([None], None, None),
        ([11, 0], -0.5, 0.0),
        ([-1, 6], -1.0, -1.0),
    ],
)
def test_nps_by_counts_and_by_sum(spark, day, by_counts, by_sum):
    df = spark.createDataFrame([(score,) for score in day], "score int")
    score = F.col("score")
    assert tuple(
        df.agg(scores.nps_by_counts(score), scores.nps_by_sum(score)).first()
    ) == (by_counts, by_sum)


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            IntegerType(),
            {"+7": 7, "-2147483648": -(2**31), "007": 7},
            ["", " 1", "1\n", "1.0", "2147483648", "٣"],
        ),
        (
            DoubleType(),
            {" 1e2 ": 100.0, ".5": 0.5, "-5.": -5.0},
            ["5d", "NaN", "Infinity", ".", "0x1p3", "1 2"],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-1-2", "2024-01-02 x", "0000-01-01"],
        ),
        (
            TimestampNTZType(),
            {"2024-03-10 02:30:00": at("2024-03-10 02:30")},
            ["2024-03-10", "2024-03-10 24:00:00"],
        ),
    ],
)
def test_cell_parsing_is_strict(spark, data_type, valid, invalid):
    expected = {**valid, **dict.fromkeys(invalid)}
    assert (
        evaluate(spark, lambda text: cells.parse_cell(text, data_type), expected)
        == expected
    )


@pytest.mark.parametrize("fraction", ["", ".SSSSSS", "[.SSSSSS]"])
def test_timestamp_cast_matches_format_based_parsing(hostile_spark, fraction):
    def parse_timestamps(time_format):
        return evaluate(
            hostile_spark,
            lambda text: cells.parse_cell(text, TimestampNTZType(), time_format),
            inputs,
        )

    date_parts = [
        "0001-01-02",
        "1582-10-10",
        "1969-12-31",
        "2023-02-29",
        "2024-03-10",
        "2024-13-01",
        "9999-12-30",
    ]
    time_parts = [
        " 02:30:00",
        " 23:59:59",
        " 23:59:60",
        " 24:00:00",
        "T02:30:00",
        " 2:30:00",
        "",
    ]
    suffixes = ["", ".000001", ".999999", ".5", ".1234567", "Z", " "]
    inputs = [
        date_part + time_part + suffix
        for date_part in date_parts
        for time_part in time_parts
        for suffix in suffixes
    ]
    assert parse_timestamps(f"yyyy-MM-dd HH:mm:ss{fraction}") == parse_timestamps(
        f"yyyy-MM-dd' 'HH:mm:ss{fraction}"
    )


def test_parse_cell_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="binary"):
        cells.parse_cell(F.lit("x"), BinaryType())


def test_strips_currency_and_parses_percentages(spark):
    stripped = {"$1,200.50": "1200.50", "Seoul, KR": "Seoul KR", "₩5": "₩5"}
    fractions = {
        "50%": 0.5,
        "%3%%": 0.03,
        "-7 %": -0.07,
        "1,250%": None,
        "n/a%": None,
        "%": None,
    }
    assert evaluate(spark, cells.strip_currency, stripped) == stripped
    assert evaluate(spark, cells.percent_to_fraction, fractions) == fractions


def test_time_arithmetic_ignores_session_time_zone(hostile_spark):
    dst_gap_ts = times.timestamp_literal("2024-03-10 02:30:00")
    result_df = hostile_spark.range(1).select(
        times.hour_of(dst_gap_ts),
        times.seconds_between(
            dst_gap_ts, times.timestamp_literal("2024-03-10 03:30:00.5")
        ),
        times.epoch_to_date(F.lit(1675738800)),
        times.epoch_to_date(F.lit(1675738800), "America/Los_Angeles"),
        times.epoch_to_date(F.lit(-1)),
        times.epoch_to_date(F.lit(times.MAX_EPOCH_SECONDS)),
    )
    expected_dates = (date(2023, 2, 7), date(2023, 2, 6), date(1969, 12, 31), date.max)
    assert tuple(result_df.first()) == (at("2024-03-10 02:00"), 3600.5, *expected_dates)


def test_parse_json_object_requires_single_complete_object_matching_schema(spark):
    invalid = ["", "null", "1", '[{"a":1}]', '{"a":1', '{"a":1}}', '{"a":1} x']
    invalid += ['{"a":1},{"a":2}', "{'a':1}", '{"a":"1"}']
    expected = {' {"b":[], "a":1}\n': (1,), "{}": (None,), **dict.fromkeys(invalid)}
    assert (
        evaluate(
            spark, lambda text: documents.parse_json_object(text, "a: INT"), expected
        )
        == expected
    )


def test_only_scores_seven_and_eight_are_passive(spark):
    expected = {
        "-1": "detractor",
        "6": "detractor",
        "7": "passive",
        "8": "passive",
        "10": "promoter",
        "none": None,
    }
    expected |= {"11": "out_of_range", "99": "out_of_range"}
    assert (
        evaluate(spark, lambda text: scores.score_class(text.try_cast("int")), expected)
        == expected
    )
