"""Tests for downloads, using local files as endpoints. All API keys and tokens are dummy values."""

import json
from email.message import Message
from urllib.error import HTTPError, URLError

from pyspark.sql import functions as F
from quayside.forecasts.service import fetch_forecasts, classify_fetch_outcomes
from quayside.names.lists import download_lists, refresh_lists
from quayside.sheets.workbooks import SheetService, download_tabs
from quayside.sources import web
from quayside.sources.tables import create_literal_df, scan_table
from quayside.sources.web import HttpClientConfig, fetch_and_store_responses
from tests.support import as_multiset

FILE_CLIENT = HttpClientConfig(schemes=("file",), retry_delay=0)


def test_response_bodies_are_stored_unchanged_and_failures_are_recorded(
    spark, target, tmp_path
):
    (tmp_path / "list").write_bytes("\ufeffa\r\n검색".encode())
    (tmp_path / "empty").write_bytes(b"")
    (tmp_path / "binary").write_bytes(b"\xff")
    urls = [
        (tmp_path / name).as_uri()
        for name in ("list", "list", "empty", "binary", "missing")
    ] + ["ftp://x", None]
    responses_df = fetch_and_store_responses(
        create_literal_df(spark, list(enumerate(urls)), "id INT, url STRING"),
        target,
        FILE_CLIENT,
    )

    (tmp_path / "list").write_text("changed after the download")
    assert [
        tuple(row)
        for row in responses_df.orderBy("id")
        .select("body", "attempts", "error")
        .collect()
    ] == [
        ("\ufeffa\r\n검색", 1, None),
        ("\ufeffa\r\n검색", 1, None),
        ("", 1, None),
        (None, 2, "UnicodeDecodeError"),
        (None, 2, "FileNotFoundError"),
        (None, 2, "SchemeNotAllowed"),
        (None, None, None),
    ]


def test_file_scheme_is_rejected_by_default(tmp_path):
    (tmp_path / "private").write_text("not for the warehouse")
    assert (
        HttpClientConfig(retries=0).get((tmp_path / "private").as_uri())["error"]
        == "SchemeNotAllowed"
    )


def test_secrets_are_sent_but_never_recorded(monkeypatch):
    requests = []

    def failing_urlopen(request, timeout):
        requests.append(request)
        if len(requests) == 1:
            raise URLError(f"cannot reach {request.full_url}")
        raise HTTPError(request.full_url, 401, request.full_url, Message(), None)

    monkeypatch.setattr(web, "urlopen", failing_urlopen)
    client = HttpClientConfig(
        retry_delay=0,
        secret_params={"key": "made-up"},
        secret_headers={"Authorization": "made-up"},
    )
    response = client.get("https://service.invalid/data?x=1")
    assert [request.full_url for request in requests] == [
        "https://service.invalid/data?x=1&key=made-up"
    ] * 2
    assert requests[0].unredirected_hdrs == {"Authorization": "made-up"}
    assert (response["http_status"], response["attempts"]) == (401, 2)
    assert "made-up" not in f"{response} {client}"


def test_forecasts_are_requested_only_for_valid_coordinates(spark, target, tmp_path):
    (tmp_path / "1").write_text('{"daily": [{}, {}]}')
    (tmp_path / "2").write_text('{"message": "quota used up"}')
    location_rows = [
        (1, 37.4132944, -126.0),
        (2, 0.0, 180.0),
        (3, -90.0, 1e-6),
        (4, 91.0, 0.0),
    ]
    locations_df = create_literal_df(
        spark, location_rows, "location_id LONG, lat DOUBLE, lon DOUBLE"
    )
    endpoint = F.format_string(f"{tmp_path.as_uri()}/%d", "location_id")
    responses_df = fetch_forecasts(
        locations_df, endpoint, "made-up-key", target, FILE_CLIENT
    )

    query_suffix = "&exclude=current,minutely,hourly,alerts&units=metric"
    assert sorted(map(tuple, classify_fetch_outcomes(responses_df).collect())) == [
        (1, "lat=37.413294&lon=-126.000000" + query_suffix, "ok", 2),
        (2, "lat=0.000000&lon=180.000000" + query_suffix, "no_daily", None),
        (3, "lat=-90.000000&lon=0.000001" + query_suffix, "failed", None),
        (4, None, "no_request", None),
    ]
    assert "made-up-key" not in str(responses_df.collect())


def test_malformed_download_keeps_last_valid_list(spark, workspace, target, tmp_path):
    source_file = tmp_path / "names.csv"
    urls_df = create_literal_df(spark, [(source_file.as_uri(),)], "url STRING")
    for body in ["name,gender\nAda,F", "name,gender\nBo,M", "name,gender\nno comma"]:
        source_file.write_text(body)
        rejected_df = refresh_lists(
            download_lists(urls_df, workspace.table("downloads"), FILE_CLIENT), target
        )
    assert as_multiset(
        scan_table(spark, target).select("name", "gender")
    ) == as_multiset([("Bo", "M")])
    assert as_multiset(rejected_df.select("reason", "line_no")) == as_multiset(
        [("field_count", 2)]
    )


def test_configured_tabs_are_downloaded_as_grids(spark, target, tmp_path):
    titles = ["first", "it's 50% a+b", "unwanted", "lost"]
    workbook_metadata = {
        "sheets": [
            {"properties": {"title": title, "index": index}}
            for index, title in enumerate(titles)
        ]
    }
    (tmp_path / "book").write_text(json.dumps(workbook_metadata))
    (tmp_path / "book.'first'").write_text('{"range": "first!A1"}')
    (tmp_path / "book.'it''s 50% a+b'").write_text('{"values": [["a", "b"], ["1"]]}')
    requested_tabs = [
        ("book", None),
        ("book", titles[1]),
        ("book", titles[1]),
        ("book", "lost"),
        ("gone", None),
    ]
    service = SheetService(
        f"{tmp_path.as_uri()}/{{sheet_id}}",
        f"{tmp_path.as_uri()}/{{sheet_id}}.{{range}}",
    )

    tabs_df = download_tabs(
        create_literal_df(spark, requested_tabs, "sheet_id STRING, tab STRING"),
        service,
        "made-up",
        target,
        FILE_CLIENT,
    )
    assert sorted(map(tuple, tabs_df.collect())) == [
        ("book", "first", 0, []),
        ("book", titles[1], 1, [["a", "b"], ["1"]]),
    ]
    failures_df = scan_table(spark, f"{target}_rejects").select("sheet_id", "reason")
    assert as_multiset(failures_df) == as_multiset(
        [("book", "FileNotFoundError"), ("gone", "FileNotFoundError")]
    )
