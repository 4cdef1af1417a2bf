"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketmill.llm import text
from marketmill.llm.batches import (
    lengths_to_bounds,
    concat_ranges,
    split_words,
    split_text_batches,
)

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PORTION_BYTES = 2**22
_REMEMBERED_WORDS = 2**20
_ENCODE_BATCH_SIZE = 256

# The concatenated token ids of several texts, and the token count of each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize `docs` into one row per piece: `doc_id`, `piece`, `start`, `length` and `ids`.

    Each document is encoded as its token ids followed by `eos_id`, and is split only if it exceeds
    `max_length`. `ids` holds little-endian uint32 values. Null or empty text gives only `eos_id`.
    Document ids may be null or duplicated; every row is treated as a separate document. Other
    columns are ignored, and empty input gives empty output.

    `tokenizer_path` points to a `tokenizers` JSON file, which only needs to exist on the driver.
    """
    if max_length < 1:
        raise ValueError(f"Cannot cut pieces of {max_length} tokens")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _CachingEncoder(Tokenizer.from_str(tokenizer_json.value))
        for batch in split_text_batches(batches, _PORTION_BYTES):
            ids, lengths = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids, np.cumsum(lengths), eos_id)
            yield _cut(batch["doc_id"], ids_with_eos, lengths + 1, max_length)

    texts = docs.select(
        F.col("doc_id").cast("long"), text.null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(tokenize, _PIECE_SCHEMA)


def _cut(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // max_length)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(lengths[doc_idx] - piece_idx * max_length, max_length)
    offsets = (lengths_to_bounds(piece_lengths) * _TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers),
        }
    )


class _CachingEncoder:
    """Produces the same token ids as `Tokenizer.encode`, caching them per word.

    Caching requires a tokenizer that marks word ends and drops whitespace, because a word's ids
    are then independent of its context. With any other tokenizer, texts are encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        added_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._by_word = (
            bool(suffix)
            and not self._encode_each([text.WHITE_SPACE])[1].any()
            and not set(added_chars) & set(text.WHITE_SPACE)
        )
        if self._by_word:
            vocabulary = tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
            self._forget()

    def encode(self, texts: pa.Array) -> EncodedBatch:
        if not self._by_word:
            return _concatenate(map(self._encode_each, _iter_text_batches(texts)))
        words = split_words(texts)
        cache_idx = self._entries(words.vocabulary.cast(pa.string()))[words.codes]
        lengths = self._lengths[cache_idx]
        ids = self._ids[
            concat_ranges(lengths_to_bounds(self._lengths)[cache_idx], lengths)
        ]
        return ids, np.diff(lengths_to_bounds(lengths)[words.bounds])

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._lengths = _concatenate([])

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses first."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        input_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        is_alpha = pc.utf8_is_alpha(distinct_words).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_alpha, self._encode_together),
            (~is_alpha, self._encode_each),
        ):
            misses = np.flatnonzero(mask & (cache_idx < 0))
            cache_idx[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
            encoded = map(encode, _iter_text_batches(distinct_words.take(misses)))
            self._ids, self._lengths = _concatenate(
                [(self._ids, self._lengths), *encoded]
            )
        return cache_idx

    def _encode_together(self, words: list[str]) -> EncodedBatch:
        """Encode alphabetic words as one string, splitting the result at end-of-word tokens.

        Each word has at least one such token. If any has more, fall back to per-word encoding.
        """
        ids, _ = self._encode_each([" ".join(words)])
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return ids, np.diff(word_ends, prepend=-1)

    def _encode_each(self, texts: list[str]) -> EncodedBatch:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), _TOKEN_ID_DTYPE), np.fromiter(
            map(len, ids), np.int64
        )


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        yield texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist()


def _concatenate(parts: Iterable[EncodedBatch]) -> EncodedBatch:
    ids, lengths = zip((np.empty(0, _TOKEN_ID_DTYPE), np.empty(0, np.int64)), *parts)
    return np.concatenate(ids), np.concatenate(lengths)
