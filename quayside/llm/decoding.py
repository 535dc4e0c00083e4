"""Decode nested encodings in a text, tracking the source offsets of each decoded character."""

import bz2
import lzma
import re
import zlib
from base64 import b64decode
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import zstandard

# Zero-width characters and full-width forms keep ASCII text human-readable while evading regex matching.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_NORMALIZATION_TABLE = dict.fromkeys(map(ord, _INVISIBLE_CHARS)) | {
    code + 0xFEE0: code for code in range(0x21, 0x7F)
}

# Detection patterns for each encoding. They behave the same in Python's re and Arrow's RE2.
_PERCENT_PATTERN = r"%[0-9A-Fa-f]{2}"
_ESCAPE_PATTERN = (
    r"[\\%]u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}|\\x([0-9A-Fa-f]{2})"
    r"|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});"
)
_UTF16_PATTERN = r"(?:[\x09-\x7e]\x00){6,}[\x09-\x7e]?"
_OBFUSCATED_PATTERN = f"[ -~][{_INVISIBLE_CHARS}]+[ -~]|[\uff01-\uff5e]"
_BASE64_START = r"[A-Za-z0-9+/_-]{16}"
ENCODED_PATTERN = "|".join(
    [
        _PERCENT_PATTERN,
        _ESCAPE_PATTERN,
        _UTF16_PATTERN,
        _OBFUSCATED_PATTERN,
        _BASE64_START,
    ]
)

_BASE64 = re.compile(rf"{_BASE64_START}[A-Za-z0-9+/_-]*={{0,2}}")
_WRAPPED_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]+={0,2}"
)
_PRINTABLE_RUN = re.compile(r"[\x00\x09-\x7e]{12}")

# Magic bytes of gzip, zlib (all four header levels), bzip2, xz and Zstandard streams.
_COMPRESSION_MAGIC = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>^x\^|x[\x01\x9c\xda])|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ)"
    r"|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_DECOMPRESS_CHUNK_SIZE = 64


class Layer(NamedTuple):
    """Decoded text (or bytes, one character per byte) and the encodings removed from it, outermost first.

    ``starts`` and ``ends`` hold each character's span in the original text, and are ``None`` for the root layer.
    """

    text: str
    encodings: tuple[str, ...] = ()
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def origin(self, start, end):
        """Map a span in this layer to its span in the original text. Accepts scalars or arrays."""
        return (
            (start, end)
            if self.starts is None
            else (self.starts[start], self.ends[end - 1])
        )

    def inner(self, text: str, encoding: str, starts, ends) -> "Layer":
        """Create a child layer from decoded text and its spans in this layer: one per character, or one shared span."""
        spans = (
            np.broadcast_to(offsets, len(text)) for offsets in self.origin(starts, ends)
        )
        return Layer(text, (*self.encodings, encoding), *spans)


def decode_layers(text: str, budget: int) -> Iterator[tuple[Layer, bool]]:
    """Yield the text and every nested layer, each with a flag for whether it was decoded and searched further.

    The worklist runs until no decoder yields anything new. Layers are deduplicated by content and source span,
    which breaks cycles and merges equivalent decoding orders. Once more than ``budget`` characters have been
    decoded, for example from a decompression bomb, any further layers are yielded with ``False``.
    """
    seen, worklist = set(), deque([Layer(text)])
    while worklist:
        layer = worklist.popleft()
        yield layer, True
        for child in _decode(layer, lambda: max(budget, 0) + 1):
            dedup_key = (child.text, *child.origin(0, len(child.text)))
            if dedup_key not in seen:
                seen.add(dedup_key)
                budget -= len(child.text)
                if budget < 0:
                    yield child, False
                else:
                    worklist.append(child)


def _decode(layer: Layer, get_size_limit: Callable[[], int]) -> Iterator[Layer]:
    yield from _unescape(
        layer, "url", _PERCENT_PATTERN, _PERCENT_PATTERN, _decode_percent_escape
    )
    if "+" in layer.text:
        yield from _unescape(
            layer,
            "url",
            _PERCENT_PATTERN,
            rf"{_PERCENT_PATTERN}|\+",
            _decode_percent_escape,
        )
    yield from _unescape(
        layer,
        "unicode",
        _ESCAPE_PATTERN,
        rf"""{_ESCAPE_PATTERN}|\\[\\/"']""",
        _decode_char_escape,
    )
    if not layer.text.isascii():
        yield from _deobfuscate(layer)
    for match in (
        re.finditer(_UTF16_PATTERN, layer.text) if "\x00" in layer.text else ()
    ):
        starts = np.arange(*match.span(), 2)
        yield layer.inner(match[0][::2], "utf-16", starts, starts + 1)
    yield from _decode_base64(layer)
    if layer.encodings:
        yield from _decompress(layer, get_size_limit)


def _iter_matching_lines(pattern: str, text: str) -> Iterator[tuple[int, str]]:
    """Yield the start offset and content of each line that contains a match for ``pattern``."""
    pattern, end = re.compile(pattern), 0
    while match := pattern.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = (
            len(text)
            if (line_break := text.find("\n", match.end())) < 0
            else line_break
        )
        yield start, text[start:end]


def _deobfuscate(layer: Layer) -> Iterator[Layer]:
    """Yield each obfuscated line with invisible characters removed and full-width forms converted to ASCII."""
    for start, line in _iter_matching_lines(_OBFUSCATED_PATTERN, layer.text):
        is_visible = np.ones(len(line), bool)
        is_visible[
            [match.start() for match in re.finditer(f"[{_INVISIBLE_CHARS}]", line)]
        ] = False
        offsets = start + np.flatnonzero(is_visible).astype(np.int32)
        yield layer.inner(
            line.translate(_NORMALIZATION_TABLE), "unicode", offsets, offsets + 1
        )


def _unescape(
    layer: Layer,
    encoding: str,
    detect_pattern: str,
    escape_pattern: str,
    decode_escape: Callable,
) -> Iterator[Layer]:
    """Yield each line that matches ``detect_pattern``, with every escape sequence decoded to a single character."""
    escape_pattern = re.compile(escape_pattern)
    for start, line in _iter_matching_lines(detect_pattern, layer.text):
        is_boundary = np.ones(len(line) + 1, bool)
        for match in escape_pattern.finditer(line):
            is_boundary[match.start() + 1 : match.end()] = False
        offsets = start + np.flatnonzero(is_boundary).astype(np.int32)
        yield layer.inner(
            escape_pattern.sub(decode_escape, line), encoding, offsets[:-1], offsets[1:]
        )


def _decode_percent_escape(match: re.Match) -> str:
    return " " if match[0] == "+" else chr(int(match[0][1:], 16))


def _decode_char_escape(match: re.Match) -> str:
    if match.lastindex is None:
        return match[0][1]
    code_point = int(
        match[match.lastindex], 10 if match.lastindex == match.re.groups else 16
    )
    return chr(code_point) if code_point <= 0x10FFFF else "\ufffd"


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode each standard or URL-safe base64 run at all four alignments, since it may have an unrelated prefix."""
    for match in (*_BASE64.finditer(layer.text), *_WRAPPED_BASE64.finditer(layer.text)):
        digits = "".join(match[0].rstrip("=").split())
        for alignment in range(4):
            aligned_digits = digits[
                alignment : len(digits) - ((len(digits) - alignment) % 4 == 1)
            ]
            decoded = b64decode(aligned_digits + "==", altchars="-_").decode("latin-1")
            if _PRINTABLE_RUN.search(decoded) or _COMPRESSION_MAGIC.search(decoded):
                char_codes = np.frombuffer(match[0].encode(), np.uint8)
                offsets = match.start() + np.flatnonzero(char_codes > 32)[
                    alignment:
                ].astype(np.int32)
                first_digit_indices = np.arange(len(decoded), dtype=np.int32) * 4 // 3
                ends = offsets[first_digit_indices + 1] + 1
                ends[-1] = match.end()
                yield layer.inner(decoded, "base64", offsets[first_digit_indices], ends)


class _ZstdDecompressor:
    """Zstandard adapter for the standard library decompressor interface. A call may exceed ``max_length`` by 2 MB."""

    def __init__(self):
        self.frame = zstandard.ZstdDecompressor().decompressobj()
        self.eof = False
        self.unused_data = b""

    def decompress(self, data: bytes, max_length: int) -> bytes:
        content = self.frame.decompress(data)
        self.eof, self.unused_data = self.frame.eof, self.frame.unused_data
        return content


_DECOMPRESSORS = {
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zstd": _ZstdDecompressor,
}


def _decompress(layer: Layer, get_size_limit: Callable[[], int]) -> Iterator[Layer]:
    """Decompress each embedded stream up to the first error. Every output character maps to the whole stream's span."""
    for match in _COMPRESSION_MAGIC.finditer(layer.text):
        decompressor_cls = _DECOMPRESSORS.get(match.lastgroup)
        decompressor = (
            decompressor_cls()
            if decompressor_cls
            else zlib.decompressobj(zlib.MAX_WBITS | 32)
        )
        content = bytearray()
        end = match.start()
        limit = get_size_limit()
        while not decompressor.eof and end < len(layer.text) and len(content) < limit:
            chunk = layer.text[end : end + _DECOMPRESS_CHUNK_SIZE].encode(
                "latin-1", "replace"
            )
            end += len(chunk)
            try:
                content += decompressor.decompress(chunk, limit - len(content))
            except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
                break
        if content:
            end = (
                end - len(decompressor.unused_data)
                if decompressor.eof
                else len(layer.text)
            )
            yield layer.inner(
                content.decode("latin-1"), match.lastgroup, match.start(), end
            )
