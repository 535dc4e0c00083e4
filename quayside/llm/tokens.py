"""Tokenize texts with a ``tokenizers`` vocabulary and split the token ids into chunks that fit a sequence."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    element_positions,
    to_list_array,
)
from quayside.llm.texts import iter_text_chunks, sanitize_text

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_SCHEMA = (
    "start BIGINT, length BIGINT, loss_tokens BIGINT, doc_tokens BIGINT, ids BINARY"
)
_SLICE_BYTES = 1 << 22
_MAX_CACHED_WORDS = 1 << 20
_WORDS_PER_CALL = 256


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_tokens: int,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
) -> DataFrame:
    """Encode each row as ``prompt``, ``text`` and ``eos_token_id``, split into chunks of up to ``max_tokens`` ids.

    Each chunk has the row's ``key``, its ``start`` and ``length`` within the row's ``doc_tokens`` tokens, and its
    ``ids`` as little-endian uint32 values. The last ``loss_tokens`` ids are non-prompt and count towards the loss.

    A null text or prompt is treated as empty, so every row produces at least the EOS token. Duplicate rows and
    rows with a null key are encoded normally, other columns are ignored, and empty input produces no chunks.
    The tokenizer file is only needed on the driver.
    """
    # Workers cache broadcast values across tasks, so an encoder stored in this one is reused too.
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = CachingEncoder(
                Tokenizer.from_str(tokenizer_broadcast.value["definition"])
            )
        encode = tokenizer_broadcast.value["encoder"].encode
        for batch in batches:
            for texts in iter_text_chunks(batch["text"], _SLICE_BYTES):
                rows = batch[: len(texts)]
                batch = batch[len(texts) :]
                encoded_prompts = (
                    encode(rows["prompt"])
                    if prompt
                    else (np.zeros(0, TOKEN_ID_DTYPE), np.zeros(len(rows), int))
                )
                row_indices, columns = _build_chunks(
                    encoded_prompts, encode(texts), eos_token_id, max_tokens
                )
                yield pa.record_batch({"key": rows["key"].take(row_indices), **columns})

    text_columns = [
        sanitize_text(column).alias(name)
        for name, column in {"text": text, "prompt": prompt}.items()
        if column
    ]
    input_df = docs_df.select(F.col(key).alias("key"), *text_columns)
    return input_df.mapInArrow(
        tokenize_batches, f"key {input_df.dtypes[0][1]}, {_CHUNK_SCHEMA}"
    ).withColumnRenamed("key", key)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids for about the first million words if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.word_ids = to_list_array(np.zeros(0, TOKEN_ID_DTYPE), np.zeros(1, int))
        probe = " It's  a\tprobe,\n\nof 12 words . "
        full_text_ids = self._encode_texts([probe])[0]
        per_word_ids = self._encode_texts(probe.split())[0]
        self.by_word = np.array_equal(full_text_ids, per_word_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self.by_word:
            return self._encode_texts(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Use the cache as the probe side so that the hash table is built on the smaller input.
        word_indices = pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        take_indices = np.full(len(words), -1)
        take_indices[word_indices[cache_hits]] = np.arange(len(cache_hits))
        new_words = words.filter(take_indices < 0)
        take_indices[take_indices < 0] = len(cache_hits) + np.arange(len(new_words))
        new_ids = self._encode_words(new_words)
        token_ids = pa.concat_arrays([self.word_ids.take(cache_hits), *new_ids]).take(
            take_indices
        )
        if (
            len(self.words) < _MAX_CACHED_WORDS
            and self.words.nbytes + new_words.nbytes < 32 * _MAX_CACHED_WORDS
        ):
            self.words = pa.concat_arrays([self.words, new_words])
            self.word_ids = pa.concat_arrays([self.word_ids, *new_ids])
        return token_ids

    def _encode_words(self, words: pa.Array) -> list[pa.ListArray]:
        encoded_batches = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self.tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(word_batch)
            )
            encoded_batches.append(
                to_list_array(
                    np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_offsets(counts)
                )
            )
        return encoded_batches

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(
                self.tokenizer.encode(text, add_special_tokens=False).ids,
                TOKEN_ID_DTYPE,
            )
            for text in texts
        ]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])


def _build_chunks(
    encoded_prompts: tuple, encoded_texts: tuple, eos_token_id: int, max_tokens: int
) -> tuple[np.ndarray, dict]:
    """Return the source row index of each chunk and the chunks' output columns."""
    (prompt_ids, prompt_counts), (text_ids, text_counts) = (
        encoded_prompts,
        encoded_texts,
    )
    ids = np.insert(text_ids, lengths_to_offsets(text_counts)[1:], eos_token_id)
    if len(prompt_ids):
        ids = np.insert(
            ids,
            np.repeat(lengths_to_offsets(text_counts + 1)[:-1], prompt_counts),
            prompt_ids,
        )
    doc_lengths = (prompt_counts + text_counts + 1).astype(np.int64)
    chunk_counts = -(-doc_lengths // max_tokens)
    row_indices = parent_indices(chunk_counts)
    starts = element_positions(chunk_counts) * max_tokens
    lengths = np.minimum(doc_lengths[row_indices] - starts, max_tokens)
    offsets = pa.array(
        lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize, pa.int32()
    ).buffers()[1]
    return row_indices, {
        "start": starts,
        "length": lengths,
        "loss_tokens": np.clip(
            starts + lengths - prompt_counts[row_indices], 0, lengths
        ),
        "doc_tokens": doc_lengths[row_indices],
        "ids": pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)]
        ),
    }
