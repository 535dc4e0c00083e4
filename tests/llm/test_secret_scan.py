"""Tests for detecting secrets in plaintext and nested encodings. All credentials are fake test values."""

import bz2
import gzip
import lzma
import zlib
from base64 import b64encode, encodebytes, urlsafe_b64encode
from urllib.parse import quote, quote_plus

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import decoding
from quayside.llm.secret_scan import (
    UNFINISHED,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns

SECRET_VALUE = "made-up/Value9"
SECRET_ASSIGNMENT = f'password = "{SECRET_VALUE}"'


def base64(content):
    return b64encode(content.encode() if isinstance(content, str) else content).decode()


def escape_characters(text, template):
    return "".join(template.format(ord(character)) for character in text)


@pytest.mark.parametrize(
    ("hidden", "encodings"),
    [
        (quote(SECRET_ASSIGNMENT), ["url"]),
        (quote_plus(SECRET_ASSIGNMENT), ["url"]),
        (quote(quote(quote(SECRET_ASSIGNMENT))), ["url"] * 3),
        (escape_characters(SECRET_ASSIGNMENT, "\\u{:04x}"), ["unicode"]),
        (escape_characters(SECRET_ASSIGNMENT, "&#{};"), ["unicode"]),
        ("\u200b".join(SECRET_ASSIGNMENT), ["unicode"]),
        (f"ｔｏｋｅｎ：{SECRET_VALUE}", ["unicode"]),
        (f"pass&#8203;word={SECRET_VALUE}", ["unicode"] * 2),
        (base64(SECRET_ASSIGNMENT), ["base64"]),
        (
            base64(
                zstandard.compress(
                    f"{SECRET_VALUE} password {SECRET_ASSIGNMENT}{' ' * 99}".encode()
                )
            ),
            ["base64", "zstd"],
        ),
        (
            "path/"
            + urlsafe_b64encode(f"???>>>{SECRET_ASSIGNMENT}".encode())
            .decode()
            .rstrip("="),
            ["base64"],
        ),
        (
            encodebytes(f"{'.' * 48}{SECRET_ASSIGNMENT}".encode()).decode().strip(),
            ["base64"],
        ),
        (base64(SECRET_ASSIGNMENT.encode("utf-16-le")), ["base64", "utf-16"]),
        (base64(zlib.compress(SECRET_ASSIGNMENT.encode())), ["base64", "zlib"]),
        (
            base64(bz2.compress(lzma.compress(SECRET_ASSIGNMENT.encode() + b" " * 99))),
            ["base64", "bzip2", "xz"],
        ),
        (
            escape_characters(
                base64(
                    gzip.compress(
                        escape_characters(
                            base64(SECRET_ASSIGNMENT), "\\x{:02x}"
                        ).encode()
                    )
                ),
                "%{:02X}",
            ),
            ["url", "base64", "gzip", "unicode", "base64"],
        ),
    ],
)
def test_encoded_secrets_are_reported_at_source_offsets(hidden, encodings):
    text = f"é😀 before\n {hidden} after"
    [(kind, start, end, encoding_chain)] = SecretScanner().spans(text)
    assert (kind, list(encoding_chain)) == ("assign", encodings)
    assert 11 <= start < end <= 11 + len(hidden)
    assert SecretScanner().suspects(pa.array([text])).all()


def test_span_covers_only_encoded_secret_value():
    encoded_value = quote(escape_characters(SECRET_VALUE, "\\u{:04x}"))
    [(_, start, end, _)] = SecretScanner().spans(f"😀 token%3D{encoded_value}&next=1")
    assert (start, end) == (10, 10 + len(encoded_value))


def test_plaintext_detection_rules():
    text = f"TOKEN:short secret='{'a1' * 12}' AKIA{'X' * 15} AKIA{'X' * 16} {'f' * 23} toKen=secret=x ſecret=123456"
    expected = [
        ("assign", 20, 44),
        ("hex", 20, 44),
        ("access", 66, 86),
        ("assign", 117, 125),
    ]
    assert SecretScanner().spans(text) == [(*span, ()) for span in expected]


def test_plaintext_secret_next_to_escape_sequence_is_reported_once():
    assert SecretScanner().spans(f"a%20b {SECRET_ASSIGNMENT}") == [
        ("assign", 18, 32, ())
    ]


def test_gzip_bomb_is_reported_without_full_decompression():
    bomb = base64(gzip.compress(gzip.compress(b" " * 20_000_000)))
    assert SecretScanner(allowance=99_000).spans(f"x {bomb}") == [
        (UNFINISHED, 2, 2 + len(bomb), ("base64", "gzip", "gzip"))
    ]


def test_zstandard_bomb_is_reported():
    bomb = base64(zstandard.compress(b" " * 50_000_000))
    assert SecretScanner(allowance=99_000).spans(bomb) == [
        (UNFINISHED, 0, len(bomb), ("base64", "zstd"))
    ]


def test_harmless_unicode_adds_no_spans():
    assert SecretScanner().spans("\ufeffsoft\u00adly\n\u200b\n你好，世界！") == []
    assert SecretScanner().spans(f"a\u200b {SECRET_ASSIGNMENT}！") == [
        ("assign", 15, 29, ())
    ]


def test_decoding_terminates_on_cycle(monkeypatch):
    monkeypatch.setattr(
        decoding,
        "_decode",
        lambda layer, _: [layer.inner(layer.text[::-1], "mirror", 0, 3)],
    )
    assert [layer.text for layer, _ in decoding.decode_layers("abc", budget=1000)] == [
        "abc",
        "cba",
        "abc",
    ]


FRAGMENTS = [
    "%",
    "25",
    "41",
    "\\u",
    "d800",
    "&#",
    "9999999;",
    "+",
    "\n",
    "=",
    "token",
    "A" * 16,
    "H4sI",
    "eJ",
    "a\x00",
]
FRAGMENTS += ["KLUv/Q", "\u200b", "％"]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, base64(SECRET_ASSIGNMENT), "😀"]), max_size=25
    ).map("".join)
)
def test_spans_stay_in_bounds_for_malformed_encodings(text):
    spans = SecretScanner().spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)
    assert not spans or SecretScanner().suspects(pa.array([text])).all()


def test_scan_and_redaction_preserve_rows_and_secret_free_texts(spark):
    long_prefix = "word " * 200_000
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{long_prefix}token={'ab' * 20}, {base64(gzip.compress(SECRET_ASSIGNMENT.encode()))}."
        ]
        * 2,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "secrets")
    detected_kinds = [
        [span.kind for span in row.secrets]
        for row in find_secrets(docs).orderBy("doc_id").collect()
    ]
    assert (
        detected_kinds
        == [[]] * len(EDGE_CASE_TEXTS) + [["assign", "hex", "assign"]] * 2
    )
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert [row.text for row in sorted(redacted.collect())] == [
        *EDGE_CASE_TEXTS,
        *[f"{long_prefix}token=[SECRET], [SECRET]."] * 2,
    ]
    assert (
        find_secrets(docs.limit(0)).collect()
        == redact_secrets(docs.limit(0)).collect()
        == []
    )
