"""Find and redact credentials in plain text and inside nested URL, Unicode, base64 and compression encodings.

No shuffle is required. A single regex prefilters each batch for texts that may contain a secret or encoded
content, and only those are decoded and scanned in Python.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.decoding import ENCODED_PATTERN, decode_layers
from quayside.llm.texts import sanitize_text

UNFINISHED = "unfinished"

_SPANS_SCHEMA = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, encodings: ARRAY<STRING>>>"
)
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "encodings": pa.list_(pa.string()),
        }
    )
)


class SecretRule(NamedTuple):
    """Rule that flags capture ``group`` of ``pattern`` if it meets ``min_length``. Patterns must use RE2 syntax."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


# Matches values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 24),
)


class SecretScanner(NamedTuple):
    """Detection rules and a decoding budget of ``expansion`` times the text length, plus ``allowance``.

    A span covers only the secret. With ``whole_matches`` it covers the full match, such as a preceding variable name.
    """

    rules: Sequence[SecretRule] = SECRET_RULES
    expansion: int = 8
    allowance: int = 1 << 22
    whole_matches: bool = False

    def spans(self, text: str) -> list[tuple[str, int, int, tuple[str, ...]]]:
        """Return the secrets in ``text`` as ``(kind, start, end, encodings)``, sorted by start, then rule order."""
        findings = {}
        for layer, fully_decoded in decode_layers(
            text, self.expansion * len(text) + self.allowance
        ):
            hits = (
                []
                if fully_decoded
                else [(len(self.rules), UNFINISHED, (0, len(layer.text)))]
            )
            for rule_idx, rule in enumerate(self.rules):
                for match in re.finditer(rule.pattern, layer.text, re.ASCII):
                    if (
                        match.end(rule.group) - match.start(rule.group)
                        >= rule.min_length
                    ):
                        hits.append(
                            (
                                rule_idx,
                                rule.kind,
                                match.span(0 if self.whole_matches else rule.group),
                            )
                        )
            for rule_idx, kind, span in hits:
                start, end = map(int, layer.origin(*span))
                findings.setdefault(
                    (start, rule_idx, end), (kind, start, end, layer.encodings)
                )
        return [findings[key] for key in sorted(findings)]

    def suspects(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that may contain a secret."""
        prefilter_pattern = "|".join(
            [*(f"(?:{rule.pattern})" for rule in self.rules), ENCODED_PATTERN]
        )
        return pc.match_substring_regex(texts, prefilter_pattern).to_numpy(
            zero_copy_only=False
        )


def find_secrets(
    docs: DataFrame, text_col: str = "text", scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end, encodings)`` with end-exclusive code point offsets.

    A plaintext secret has no encodings. An encoded secret lists them outermost first, and its span covers the
    encoded characters, or the whole stream if it was compressed. Content that cannot be decoded within the
    scanner's budget is reported as a span of kind ``unfinished`` rather than silently skipped.

    Each row is scanned in full and independently, so duplicate rows get identical results. Null and empty texts
    have no secrets, empty input produces empty output, and an existing ``secrets`` column is overwritten.
    """

    @F.arrow_udf(_SPANS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, scanner.suspects(texts))
        return pa.array(
            [scanner.spans(text.as_py()) if flagged else [] for text, flagged in pairs],
            _ARROW_SPANS_TYPE,
        )

    # Mark as nondeterministic so the optimiser does not duplicate the UDF call in downstream filters.
    return docs.withColumn(
        "secrets", scan.asNondeterministic()(sanitize_text(text_col))
    )


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    mask: str = "[SECRET]",
    scanner: SecretScanner = SecretScanner(),
) -> DataFrame:
    """Replace the spans reported by :func:`find_secrets` with ``mask``, merging any that overlap.

    All rows and other columns are preserved. Texts without secrets, including null and empty ones, are unchanged.
    """

    def redact_text(text: str) -> str | None:
        segments, cursor = [], 0
        for _, start, end, _ in scanner.spans(text):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]]) if segments else None

    @F.arrow_udf("STRING")
    def redact(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, scanner.suspects(texts))
        return pa.array(
            [redact_text(text.as_py()) if flagged else None for text, flagged in pairs],
            pa.string(),
        )

    return docs.withColumn(
        text_col,
        F.coalesce(
            redact.asNondeterministic()(sanitize_text(text_col)), F.col(text_col)
        ),
    )
