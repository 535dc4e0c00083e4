"""Generate small input tables in which nearly every row is an edge case.

All data is synthetic, including the corrupted documents. Keys are skewed: one user, session, location and URL
each account for about a third of their table. Values have low cardinality, so ties, duplicates and nulls are
common, and many timestamps fall in the Los Angeles DST gap on 10 March 2024.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.sources.datasets import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<ARRAY<STRING>>": pa.list_(pa.list_(pa.string())),
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "\\N",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    "a\nb",
    "a\r\nb",
    "cr\r",
    "#x",
    "검색",
]
CHANNELS = [
    "ads",
    "ads",
    "ads",
    "email",
    "email",
    "social",
    "Ads",
    " ads",
    "",
    "～",
    "\U0001f600",
    None,
]
DST_GAP_HOUR = datetime(2024, 3, 10, 2)


def write_tables(tables: dict[str, list[tuple]], folder: Path) -> str:
    """Write all input tables to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = pa.schema(
            [
                (column, _ARROW_TYPES[data_type])
                for column, data_type in map(str.split, schema.split(", "))
            ]
        )
        rows = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    responses = [
        _random_survey_response(rng, _random_skewed_key(rng, 1500)) for _ in range(2200)
    ]
    responses_by_id = {row[0]: row for row in responses}
    tabs = _tabs(rng)
    return {
        "user_session_channel": _with_duplicates(
            rng, [_random_session(rng) for _ in range(1000)]
        ),
        "session_timestamp": _with_duplicates(
            rng, [_random_session_timestamp(rng) for _ in range(1000)]
        ),
        "nps_responses": _with_duplicates(rng, responses),
        "nps_source": [
            _random_source_response(rng, response_id, responses_by_id.get(response_id))
            for response_id in [0, *range(900, 1700, 2)]
        ],
        "nps_summary_old": _with_duplicates(
            rng, [(_value_or_null(rng, _day(rng)), rng.random()) for _ in range(30)]
        ),
        "nps_csv_files": [
            (file_id, f"key/{file_id % 50}", *_random_csv_file(rng))
            for file_id in range(120)
        ],
        "forecast_locations": [
            _random_location(rng, location_id) for location_id in range(40)
        ],
        "forecast_responses": [_reply(rng, response_id) for response_id in range(300)],
        "forecast_versions": _with_duplicates(
            rng, [_random_forecast_version(rng) for _ in range(1500)]
        ),
        "name_gender_files": [
            _random_name_file(rng, file_id) for file_id in rng.sample(range(500), 120)
        ],
        "sheet_tabs": tabs,
        "sheet_loads": [
            _random_sheet_load(rng, load_id, rng.choice(tabs)) for load_id in range(300)
        ],
    }


def _value_or_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.08 else value


def _value_or_edge_case(
    rng: Random, value: object, edge_cases: list, share: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < share else value


def _random_skewed_key(rng: Random, num_keys: int) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(num_keys)


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _day(rng: Random) -> date:
    return date(2024, 5, 27) + timedelta(days=rng.randrange(12))


def _random_timestamp(rng: Random) -> datetime:
    base_time = rng.choice(
        [DST_GAP_HOUR, datetime(2024, 6, 1), datetime(2024, 4, 1), None]
    )
    if base_time is None:
        return datetime(2023, 7, 1) + timedelta(
            days=rng.randrange(400), minutes=rng.randrange(3)
        )
    return base_time + timedelta(
        minutes=15 * rng.randrange(-9, 9), microseconds=rng.choice([0, 0, 0, 1])
    )


def _random_session(rng: Random) -> tuple:
    return (
        _value_or_null(rng, _random_skewed_key(rng, 600) - 5),
        _value_or_null(rng, f"s{_random_skewed_key(rng, 900)}"),
        rng.choice(CHANNELS),
    )


def _random_session_timestamp(rng: Random) -> tuple:
    session_key = _random_skewed_key(rng, 900)
    ts = (
        _random_timestamp(rng)
        if session_key
        else DST_GAP_HOUR + timedelta(days=rng.choice([-70, 0, 30]))
    )
    return _value_or_null(
        rng, _value_or_edge_case(rng, "s", ["S"]) + str(session_key)
    ), _value_or_null(rng, ts)


def _random_survey_response(rng: Random, response_id: int) -> tuple:
    created_at = _random_timestamp(rng)
    received_at = created_at + timedelta(
        hours=rng.choice([-1, 0, 0, 24, 24.001, 31, 33, 200])
    )
    score = _value_or_null(
        rng, _value_or_edge_case(rng, rng.randrange(11), [-1, 11, 99])
    )
    feedback = _value_or_edge_case(rng, None, EDGE_CASE_STRINGS, share=0.5)
    return (
        response_id,
        _value_or_null(rng, created_at),
        score,
        _value_or_null(rng, _random_skewed_key(rng, 600) - 5),
        received_at,
        feedback,
    )


def _random_source_response(
    rng: Random, response_id: int, existing_row: tuple | None
) -> tuple:
    """Return a new response, or ``existing_row`` (if given) with zero or more columns changed."""
    new_row = _random_survey_response(rng, response_id)
    return tuple(
        _value_or_edge_case(rng, old, [new], share=0.2)
        for old, new in zip(existing_row or new_row, new_row)
    )


def _random_csv_file(rng: Random) -> tuple[bool, str]:
    def make_record() -> str:
        timestamp = "2024-03-10 02:30:00"
        fields = [
            rng.choice(["1", "+7", "-007", '"12"', "", '""', "9223372036854775807"]),
            rng.choice([timestamp, f'"{timestamp}"', ""]),
            rng.choice(["9", "-2147483648", ""]),
            rng.choice(["5", ""]),
            timestamp,
            rng.choice(
                [
                    "",
                    '""',
                    " x ",
                    'mid"quote',
                    '"a,""b""\r\n\nc"',
                    "\\N",
                    "a\rb",
                    ' "x"',
                    '"\\"',
                ]
            ),
        ]
        malformed_values = [
            " 1",
            "1.0",
            "٣",
            "2147483648",
            "2024-02-30 00:00:00",
            f"{timestamp}.5",
            "a,b",
            '"x"y',
            '"open',
            '"1\n"',
        ]
        if rng.random() < 0.15:
            fields[rng.randrange(6)] = rng.choice(malformed_values)
        return _value_or_edge_case(rng, ",".join(fields), ["", "", "", "", " ", "1,2"])

    has_header = rng.random() < 0.5
    header = (
        [rng.choice(["id,created_at", "\n\nid", '"a\nb",c', '"a"b'])]
        if has_header
        else []
    )
    line_end = rng.choice(["\n", "\r\n"])
    records = header + [make_record() for _ in range(rng.randrange(6))]
    return has_header, line_end.join(records) + rng.choice(["", line_end, line_end * 2])


def _random_location(rng: Random, location_id: int) -> tuple:
    lat = _value_or_edge_case(
        rng,
        round(rng.uniform(-90, 90), 6),
        [None, 90.0, 90.5, float("nan"), 1e-6, 1.23456789],
        0.3,
    )
    lon = _value_or_edge_case(
        rng, round(rng.uniform(-180, 180), 2), [None, -180.0, float("inf"), 0.0], 0.2
    )
    time_zones = [
        "Asia/Seoul",
        "America/Los_Angeles",
        "Pacific/Kiritimati",
        "Etc/GMT+12",
        "US/Eastern",
        "UTC",
    ]
    return (
        location_id,
        lat,
        lon,
        rng.choice([*time_zones, "asia/seoul", " Asia/Seoul", "+09:00", "", None]),
    )


def _random_load_time(rng: Random) -> datetime:
    return datetime(2024, 5, 26) + timedelta(hours=12 * rng.randrange(20))


def _random_temperature(rng: Random) -> float | None:
    return _value_or_edge_case(
        rng, rng.randrange(8) / 2, [None, float("nan"), float("inf"), -7.25]
    )


def _random_forecast_version(rng: Random) -> tuple:
    location_id = _random_skewed_key(rng, 45)
    day = _value_or_null(rng, _day(rng)) if location_id else date(2024, 6, 2)
    temperatures = [
        _random_temperature(rng),
        _value_or_edge_case(rng, 0.0, [None, 1.0]),
        _value_or_edge_case(rng, 9.0, [None, 8.0]),
    ]
    return location_id, day, *temperatures, _value_or_null(rng, _random_load_time(rng))


def _reply(rng: Random, response_id: int) -> tuple:
    def make_daily_entry() -> object:
        edge_case_temps = [None, "12", "NaN", True, [1], {}, 1e300, 10**25]
        temp = {
            name: _value_or_edge_case(rng, rng.randrange(8) / 2, edge_case_temps, 0.02)
            for name in ("max", "day", "min")
        }
        timestamp = 1716768000 + 21600 * rng.randrange(48)
        edge_case_timestamps = [
            None,
            str(timestamp),
            float(timestamp),
            timestamp * 1000,
            -1,
            0,
            2**70,
            253402300800,
        ]
        day = {
            "temp": _value_or_edge_case(rng, temp, [None, 3, [temp]], 0.02),
            "dt": _value_or_edge_case(rng, timestamp, edge_case_timestamps, 0.05),
        }
        return _value_or_edge_case(
            rng,
            day,
            [None, 5, "text", [day], json.dumps(day), {"DT": timestamp, "temp": temp}],
            0.04,
        )

    current_day = _value_or_edge_case(
        rng,
        make_daily_entry(),
        [None, 5, "today", [1, {"a": 2}], {"dt": "x", "temp": []}],
        0.3,
    )
    daily = _value_or_edge_case(
        rng,
        [current_day] + [make_daily_entry() for _ in range(rng.randrange(5))],
        [None, [], {}, 5, "[1,2]"],
    )
    payload = {
        "timezone": {"daily": []},
        _value_or_edge_case(rng, "daily", ["Daily"], 0.03): daily,
        "error": "none",
    }
    text = json.dumps(payload, indent=rng.choice([None, 1]))
    malformed_bodies = [
        None,
        "",
        "null",
        "7",
        f"[{text}]",
        text[:-1],
        text[:-25],
        text + "}",
        text * 2,
        f"{text},{text}",
    ]
    body = _value_or_edge_case(
        rng,
        f" {text}\n",
        [*malformed_bodies, text.replace('"', "'"), text + " junk"],
        0.15,
    )
    return (
        response_id,
        _random_skewed_key(rng, 45),
        _random_load_time(rng),
        _value_or_edge_case(rng, 200, [None, 500]),
        body,
    )


def _random_name_file(rng: Random, file_id: int) -> tuple:
    def make_line() -> str:
        name = rng.choice(
            [
                "Ada",
                " ada ",
                "ADA",
                "O'Neil",
                "Zoé",
                "Zoe\u0301",
                "ÉVA",
                "",
                "a\rb",
                "\tBo",
                "Al",
            ]
        )
        valid_line = f"{name}{rng.choice('aeon ')},{rng.choice(['F', 'F', 'M', ' m', 'f ', '', 'X'])}"
        return _value_or_edge_case(
            rng,
            valid_line,
            ["", "", ",", "name,gender", " ", "Ada", '"Lee, Jo",F'],
            0.08,
        )

    lines = [rng.choice(["name,gender", "\ufeffname,gender", "", "no comma"])]
    body = rng.choice(["\n", "\r\n"]).join(
        lines + [make_line() for _ in range(rng.randrange(12))]
    )
    body = _value_or_edge_case(
        rng, body + rng.choice(["", "\n", "\r\n", "\r"]), [None, ""]
    )
    url = f"https://lists.invalid/{_random_skewed_key(rng, 30)}"
    return (
        file_id,
        url,
        _random_load_time(rng),
        _value_or_edge_case(rng, 200, [None, 404]),
        body,
    )


def _tabs(rng: Random) -> list[tuple]:
    def make_counts_row() -> list:
        cells = [
            rng.choice(["1", " 42 ", "+7", "-2147483648", "", " ", None])
            for _ in range(4)
        ]
        return [
            _value_or_edge_case(
                rng, cell, ["1,000", "1.0", "2147483648", "\t1", "1\n", "٣"], 0.01
            )
            for cell in cells
        ]

    def make_cell(valid_values: list, invalid_values: list) -> str | None:
        return _value_or_edge_case(rng, rng.choice(valid_values), invalid_values, 0.03)

    def make_spend_row() -> list:
        return [
            make_cell(
                ["2024-03-10", "2023-12-31", "$2024-06-01", ""], ["2024-02-30", "Total"]
            ),
            rng.choice(CHANNELS),
            rng.choice(EDGE_CASE_STRINGS),
            make_cell(
                ["$1,200.50", "-$3", " 1e2 ", ".5", "5.", "$", None], ["5%", "5d", " "]
            ),
            make_cell(
                ["12.5%", "%3%%", "1,250%", "7 %", "0.5", ""], ["%", "n/a%", "5% "]
            ),
        ]

    def make_grid(title: str) -> list:
        make_row = make_spend_row if title == "spend" else make_counts_row
        header = (
            ["day", "channel", "campaign", "cost, $", "rate %"]
            if title == "spend"
            else list("abcd")
        )
        header = _value_or_edge_case(
            rng,
            header,
            [header[::-1], header[:-1], [*header, "x"], [*header[:-1], "a"]],
            0.3,
        )
        rows = [
            _value_or_edge_case(
                rng, make_row(), [header, [], None, make_row()[:2]], 0.2
            )
            for _ in range(rng.randrange(7))
        ]
        return _value_or_edge_case(
            rng,
            _value_or_edge_case(rng, [], [[["Report"]]], 0.2) + [header] + rows,
            [[], [[]], [None]],
        )

    titles = ["counts", "Counts", "counts ", "spend", "it's 100%"]
    return [
        (f"book {workbook_index}", title, rng.randrange(3), make_grid(title))
        for workbook_index in range(40)
        for title in rng.sample(titles, 3)
    ]


def _random_sheet_load(rng: Random, load_id: int, tab: tuple) -> tuple:
    sheet_id = _value_or_edge_case(rng, tab[0], ["missing"], 0.03)
    title = _value_or_edge_case(rng, tab[1], [None, None, "missing"], 0.2)
    table = _value_or_edge_case(
        rng, "channel_spend" if tab[1] == "spend" else "sheet_ints", ["sheet_notes"]
    )
    header_line = rng.choice([None, None, None, 1, 1, 1, 2, 2, 0, -1, 99])
    return (
        load_id,
        sheet_id,
        title,
        table,
        header_line,
        *rng.choices([True, False, None], k=2),
    )
