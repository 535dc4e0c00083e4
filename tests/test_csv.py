"""Tests for lossless CSV round trips and rejection of malformed files."""

import csv
import io
from itertools import product
from pathlib import Path
from random import Random
from uuid import uuid4

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from quayside.sources.csv_records import read_records, split_records
from quayside.sources.csv_validation import (
    CsvDialect,
    bulk_load,
    parse_csv_records,
    find_first_errors,
    load_into,
)
from quayside.sources.files import (
    resolve_arrow_filesystem,
    read_documents,
    write_documents,
)
from quayside.sources.tables import (
    create_table,
    create_literal_df,
    scan_table,
    get_table_location,
)
from tests.support import at, as_multiset, local_path, count_scanned_rows

FILES_SCHEMA = "file_id LONG, has_header BOOLEAN, body STRING"
texts = st.text(st.sampled_from(',"\\\r\n \t#Na\0é\ufeff'), max_size=6)
few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def test_record_boundaries_are_independent_of_input_splits(spark, tmp_path):
    """Read random quotes, commas and line endings in 40-byte splits. Most files are deliberately malformed."""
    rng, session = Random(1), spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 40)
    session.conf.set("spark.sql.files.maxPartitionNum", 6)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    tokens = ['"', ",", "é", "\n", "\r\n", "\r"]
    bodies = {
        f"{n} +%.csv": "".join(rng.choices(tokens, [n % 5, 3, 3, 2, 1, 1], k=300)) + "."
        for n in range(40)
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())

    results = sorted(read_records(session, str(tmp_path)).collect())
    for name, expected in (
        spark.createDataFrame(bodies.items())
        .select("_1", split_records(F.col("_2")))
        .collect()
    ):
        *complete_records, (record_no, last_record) = [
            row[1:] for row in results if local_path(row.file).name == name
        ]
        assert complete_records == list(enumerate(expected[:-1], 1))
        assert record_no == len(expected) and expected[-1].startswith(last_record)


def test_small_files_share_one_task_and_records_are_numbered_per_file(spark, tmp_path):
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    for file_id in range(100):
        (tmp_path / str(file_id)).write_text(f'{file_id}\n"a\nb"\n')
    sc.setLocalProperty("spark.jobGroup.id", job_group := uuid4().hex)
    try:
        records_df = read_records(session, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    [scan_stage_id] = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup(job_group))
    ).stageIds
    assert tracker.getStageInfo(scan_stage_id).numTasks == 1
    expected = [
        (str(file_id), *record)
        for file_id in range(100)
        for record in [(1, str(file_id)), (2, '"a\nb"')]
    ]
    assert as_multiset(
        (local_path(row.file).name, *row[1:]) for row in records_df.collect()
    ) == as_multiset(expected)


@pytest.mark.parametrize(("text", "passes"), [('"a,b"', 2), ("plain", 3)])
def test_resolves_splits_and_multiline_records_without_extra_full_scans(
    spark, tmp_path, text, passes
):
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    records = [f'{i},"a\nb"' if i % 500 == 0 else f"{i},{text}" for i in range(2000)]
    (tmp_path / "export.csv").write_text("\n".join(records))
    sc.setLocalProperty("spark.jobGroup.id", job_group := uuid4().hex)
    try:
        assert as_multiset(
            read_records(session, str(tmp_path)).drop("file")
        ) == as_multiset(enumerate(records, 1))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < count_scanned_rows(spark, job_group) / len(records) < passes + 0.1


@pytest.mark.parametrize("skip_mark", [False, True])
def test_handles_bom_blank_lines_and_duplicates_across_splits(
    spark, tmp_path, skip_mark
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 30)
    session.conf.set("spark.sql.files.maxPartitionNum", 4)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    records = ["1,é", "1,é", ",", '2,""', '3,"' + "long\n\n" * 20 + '"', "4,검색"] * 2
    (tmp_path / "empty").write_bytes(b"")
    (tmp_path / "blank").write_bytes(b"\n\r\n")
    expected = []
    for file_id, (bom, separator, suffix) in enumerate(
        product(["", "\ufeff"], ["\n", "\r\n\n"], ["", "\n"])
    ):
        (tmp_path / str(file_id)).write_bytes(
            (bom + separator.join(records) + suffix).encode()
        )
        first_record = records[0] if skip_mark else bom + records[0]
        expected += [
            (str(file_id), *record)
            for record in enumerate([first_record, *records[1:]], 1)
        ]
    results = read_records(session, str(tmp_path), skip_mark).collect()
    assert as_multiset(
        (local_path(row.file).name, *row[1:]) for row in results
    ) == as_multiset(expected)


def test_empty_file_loads_no_rows_without_errors(spark, tmp_path, target):
    create_table(spark, target, "id INT, kind STRING")
    (tmp_path / "export.csv").write_bytes(b"")
    assert (
        load_into(spark, str(tmp_path), target).isEmpty()
        and scan_table(spark, target).isEmpty()
    )


def test_timestamp_format_is_configurable(spark):
    files_df = spark.createDataFrame(
        [(1, False, "31.01.2024 09:30\n2024-01-31 09:30:00")], FILES_SCHEMA
    )
    parsed_df = parse_csv_records(
        files_df, "at TIMESTAMP_NTZ", CsvDialect("dd.MM.yyyy HH:mm")
    )
    assert as_multiset(parsed_df.select("at", "reason")) == as_multiset(
        [(at("2024-01-31 09:30"), None), (None, "at")]
    )


@few_examples
@given(records=st.lists(st.tuples(texts, texts), min_size=20, max_size=60))
@example(records=[('"' * 50_000, "a,\n" * 50_000)])
def test_parses_python_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed_df = parse_csv_records(
        spark.createDataFrame([(1, False, buffer.getvalue())], FILES_SCHEMA),
        "a STRING, b STRING",
    )
    assert as_multiset(parsed_df) == as_multiset(
        (1, a or None, b or None, record_no, None)
        for record_no, (a, b) in enumerate(records, 1)
    )


def test_validation_matches_python_strict_csv_reader(spark):
    """Check all sequences of up to six quotes, commas, letters and line endings. Most are deliberately malformed."""
    bodies = [
        "".join(tokens)
        for size in range(7)
        for tokens in product(['"', ",", "a", "\n", "\r\n"], repeat=size)
    ]
    expected = []
    for file_id, body in enumerate(bodies):
        record_no, reason = 1, None
        try:
            for record in filter(
                None, csv.reader(io.StringIO(body, newline=""), strict=True)
            ):
                if len(record) != 2:
                    reason = "field_count"
                    break
                record_no += 1
        except csv.Error:
            reason = "quoting"
        expected += [(file_id, record_no, reason)] if reason else []
    files_df = spark.createDataFrame(
        [(file_id, False, body) for file_id, body in enumerate(bodies)], FILES_SCHEMA
    )
    assert as_multiset(
        find_first_errors(files_df, "a STRING, b STRING")
    ) == as_multiset(expected)


def test_reports_first_error_per_file(spark):
    # Synthetic files that are deliberately malformed.
    cases = {
        'h\n\n1,"a\nb"\n2,"open': (3, "quoting"),
        'h\n1,"a"b\nx,y,z': (2, "quoting"),
        '"h\n1,a': (1, "quoting"),
        "h\n1,a\n \n": (3, "field_count"),
        "h\n1.5,a": (2, "number"),
    }
    files_df = spark.createDataFrame(
        [(file_id, True, body) for file_id, body in enumerate([*cases, 'h\n1,a"b'])],
        FILES_SCHEMA,
    )
    expected = [(file_id, *error) for file_id, error in enumerate(cases.values())]
    assert as_multiset(
        find_first_errors(files_df, "number INT, text STRING")
    ) == as_multiset(expected)


def test_bulk_load_replaces_rows_only_for_valid_files(spark, target, tmp_path):
    def write_and_load(*bodies):
        for file_id, body in enumerate(bodies, 1):
            (tmp_path / str(file_id)).write_text(body)
        return bulk_load(
            spark,
            str(tmp_path),
            "number INT",
            target,
            F.col("name") == "3",
            F.col("name").cast("long"),
        )

    write_and_load("1\n1", "2", "header\n3", "4", "5")
    rejected_df = write_and_load("1\n1", "20\nbad", "only a header", "", "\ufeff50")
    assert as_multiset(rejected_df) == as_multiset([(2, 2, "number"), (5, 1, "number")])
    assert as_multiset(scan_table(spark, target)) == as_multiset(
        [(1, 1), (1, 1), (2, 2), (5, 5)]
    )


def test_document_round_trip_preserves_content(spark, tmp_path):
    documents = [("a.txt", "\ufeffline\r\n검색"), ("b c.txt", "\n"), ("d +.txt", "")]
    write_documents(
        spark.createDataFrame(
            [("a.txt", "to be replaced")], "name STRING, body STRING"
        ),
        str(tmp_path),
    )
    assert (
        write_documents(
            spark.createDataFrame(documents, "name STRING, body STRING"), str(tmp_path)
        )
        == 3
    )
    assert as_multiset(read_documents(spark, str(tmp_path))) == as_multiset(documents)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "a.txt",
        "b c.txt",
        "d +.txt",
    ]


@pytest.mark.parametrize("name", ["../outside.txt", "/outside.txt"])
def test_write_documents_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(PySparkException, match="plain file name"):
        write_documents(
            create_literal_df(spark, [(name, "")], "name STRING, body STRING"),
            str(tmp_path / "inside"),
        )


def test_arrow_filesystem_uses_session_s3a_config(spark, monkeypatch):
    # The credentials are dummy values, and no network connection is made.
    session = spark.newSession()
    for name, value in {
        "access.key": "usual",
        "secret.key": "made-up",
        "bucket.exports.access.key": "own",
    }.items():
        session.conf.set(f"fs.s3a.{name}", value)
    monkeypatch.setattr("quayside.sources.files.qualified", lambda _, path: path)
    monkeypatch.setattr("quayside.sources.files.S3FileSystem", dict)
    expected = {"access_key": "own", "secret_key": "made-up"}
    assert resolve_arrow_filesystem(session, "s3a://exports/sheets") == (
        expected,
        "exports/sheets",
    )
