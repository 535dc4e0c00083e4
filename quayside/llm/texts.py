"""Texts inside a task: their bytes, words and word shingles, for many texts at a time."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    element_positions,
    run_offsets,
    splitmix64,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Each word's byte range and 64-bit hash, and the number of words in each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def sanitize_text(column: str | Column) -> Column:
    """The column as tasks take it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def iter_text_chunks(texts: pa.Array, size: int = 1 << 19) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``size`` bytes, so that a task's memory does not depend on its batch size."""
    before = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    bounds = run_offsets(before // size)
    for start, end in zip(bounds, bounds[1:]):
        yield texts[start:end]
    # Workers outlive their tasks, and Arrow would let each sit on the most memory that it ever needed.
    pa.default_memory_pool().release_unused()


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the bounds between the texts."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(texts: pa.Array) -> WordSpans:
    """The runs of characters between ASCII white space. Hashes ignore the case of A to Z."""
    data, bounds = get_text_buffers(pc.ascii_lower(texts))
    starts, ends = _find_word_ranges(data, bounds)
    return WordSpans(
        starts,
        ends,
        _hash_ranges(data, starts, ends),
        np.diff(np.searchsorted(starts, bounds)),
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """The number of words in each text."""
    data, bounds = get_text_buffers(texts)
    return np.diff(np.searchsorted(_find_word_ranges(data, bounds)[0], bounds))


def compute_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text's runs of ``width`` words, and how many each text has.

    A text of fewer words has one shingle, made of them all; a text without words has none.
    """
    words = split_words(texts)
    gaps = (width - 1) * np.arange(len(texts) + 1)
    spaced = np.zeros(len(words.hashes) + gaps[-1], np.uint64)
    spaced[np.arange(len(words.hashes)) + np.repeat(gaps[:-1], words.counts)] = (
        words.hashes
    )
    rolled = spaced
    for step in range(1, width):
        rolled = splitmix64(rolled[:-1]) + spaced[step:]

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = rolled[
        np.repeat((lengths_to_offsets(words.counts) + gaps)[:-1], counts)
        + element_positions(counts)
    ]
    for own in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        own.sort()
    firsts = run_offsets(parent_indices(counts), shingles)[:-1]
    return shingles[firsts], np.diff(
        np.searchsorted(firsts, lengths_to_offsets(counts))
    )


def _find_word_ranges(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    joined = inside[:-1] & inside[1:]
    joined[bounds] = False
    return np.flatnonzero(inside[1:] & ~joined), np.flatnonzero(inside[:-1] & ~joined)


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte ranges, eight bytes at a step."""
    eights = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    steps = (ends - starts + 7) >> 3
    done = 8 * element_positions(steps)
    taken = np.minimum(np.repeat(ends - starts, steps) - done, 8)
    parts = eights[np.repeat(starts, steps) + done] & _LOW_BYTE_MASKS[taken]
    mixed = splitmix64(splitmix64(parts) + (done + taken).view(np.uint64))
    return np.diff(np.cumsum(mixed)[np.cumsum(steps) - 1], prepend=np.uint64(0))
