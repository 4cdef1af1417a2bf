"""Array helpers for the steps that run on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class EncodedTexts(NamedTuple):
    """Texts as numbers: text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> EncodedTexts:
    """Split at ASCII white space. A null text has no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = lengths_to_bounds(pc.list_value_length(parts).to_numpy())
    blanks = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    bounds -= np.searchsorted(blanks, bounds)
    return EncodedTexts(encoded.dictionary, np.delete(codes, blanks), bounds)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `arange(start, start + length)` over all pairs."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The first position of every run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges that hold at most `limit` of size, plus one item."""
    return pairwise(
        [*run_starts(lengths_to_bounds(sizes)[:-1] // limit).tolist(), len(sizes)]
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds about `limit` bytes of `text` at most."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in chunk_ranges(sizes, limit):
            yield batch.slice(start, end - start)
