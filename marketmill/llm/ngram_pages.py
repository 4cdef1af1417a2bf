"""Encode texts as compact pages of whole words for n-gram counting and scoring.

Each distinct word is one symbol, without normalization, and is represented by a 64-bit hash. An
n-gram's key combines the hashes of its language and its words. Keys are shuffled and stored in
blocks, one for each shard of the key range.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from xxhash import xxh64_intdigest

from marketmill.llm import key_blocks
from marketmill.llm.batches import run_starts, split_words, split_text_batches

# Text boundary markers. They are whitespace, so they cannot collide with a word.
START, END = _MARKS = "\t", "\n"
# Values stored per n-gram: its own count, the total count of its continuations, and the number of
# continuations with a count of 1, 2 and 3+. Most n-grams are continued exactly once, so that case
# is not stored and is implied for any known n-gram without a total.
VALUE_FIELDS = ("count", "total", "once", "twice", "more")
# Discounts for counts of 1, 2 and 3+, used when there is too little text for a valid estimate.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Word shape replacements for runs of lowercase or caseless letters, uppercase letters and digits.
_SHAPE_PATTERNS = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "0"),
)
_ASCII_SHAPE_TABLE = bytes.maketrans(
    (ascii_letters + digits).encode(), b"a" * 26 + b"A" * 26 + b"0" * 10
)
_PAGE_SCHEMA = (
    "langs array<string>, hashes binary, shapes binary, n_symbols long, symbols binary"
)
_PAGE_BLOCK_SCHEMA = f"{key_blocks.SCHEMA}, page long"
PAGE_BYTES = 2**22
_KEYS_PER_SHARD = 2**21
# Approximate memory use of an n-gram during counting, as a multiple of a model entry's.
_OCCURRENCE_WEIGHT = 4
_HASH_MULTIPLIER = 0x9E3779B185EBCA87


def build_pages(texts: DataFrame) -> DataFrame:
    """Encode rows of `key`, `lang` and `text` into pages."""
    schema = StructType.fromDDL(_PAGE_SCHEMA).add(
        "keys", ArrayType(texts.schema["key"].dataType)
    )
    return texts.mapInArrow(_encode_pages, schema)


def required_shard_count(n_keys: int) -> int:
    """Return the number of shards needed for each shard's keys to fit in one task."""
    return 1 + n_keys // _KEYS_PER_SHARD


def build_model_entries(
    packed: DataFrame, order: int, n_grams: int, wave: int, waves: int
) -> DataFrame:
    """Build the model entries for one of `waves` counting passes, as one block per shard.

    `n_grams` is the total across all pages. N-grams are assigned to waves by context, so each wave
    can be counted independently.
    """
    shards = required_shard_count(n_grams)
    counting_shards = required_shard_count(_OCCURRENCE_WEIGHT * n_grams // waves)
    emit_blocks = partial(
        _emit_ngram_blocks, order=order, shards=counting_shards, wave=wave, waves=waves
    )

    def count_shard(occurrences: pa.Table) -> pa.Table:
        return key_blocks.partition_by_shard(*_count_ngrams(occurrences), shards)

    occurrences = packed.drop("keys").mapInArrow(emit_blocks, key_blocks.SCHEMA)
    return merge_entries(
        occurrences.groupBy("shard").applyInArrow(count_shard, key_blocks.SCHEMA),
        shards,
    )


def merge_entries(entries: DataFrame, shards: int) -> DataFrame:
    """Merge entries into one block per shard, summing values by key."""

    def merge_blocks(blocks: pa.Table) -> pa.Table:
        keys, values = _sum_values_by_key(*key_blocks.concat_blocks(blocks))
        keep_idx = np.flatnonzero((values[:, 0] > 0) | (values[:, 1] > 1))
        return key_blocks.partition_by_shard(
            keys[keep_idx], values.take(keep_idx, axis=0), shards
        )

    return entries.groupBy("shard").applyInArrow(merge_blocks, key_blocks.SCHEMA)


def score_pages(
    pages: DataFrame, entries: DataFrame, shards: int, order: int
) -> DataFrame:
    """Score each text, returning `key`, `lang`, `n_repeats` and per-symbol `log_probabilities`.

    `pages` is read several times, so its `page` IDs must be stable. If the lookups per shard would
    not fit in one task, each shard of `entries` is replicated and the requests are salted by page.
    """
    n_symbols = pages.agg(F.sum("n_symbols")).first()[0] or 0
    requests = pages.drop("keys").mapInArrow(
        partial(_emit_lookup_requests, order=order, shards=shards), _PAGE_BLOCK_SCHEMA
    )
    if (n_replicas := required_shard_count(order * n_symbols // shards)) > 1:
        first_replica = F.col("shard") * n_replicas
        entries = entries.withColumn(
            "shard",
            F.explode(F.sequence(first_replica, first_replica + n_replicas - 1)),
        )
        requests = requests.withColumn(
            "shard", first_replica + F.pmod(F.xxhash64("page"), F.lit(n_replicas))
        )
    by_shard = entries.groupBy("shard").cogroup(requests.groupBy("shard"))
    lookup_results = by_shard.applyInArrow(_resolve_lookup_requests, _PAGE_BLOCK_SCHEMA)

    def score_page(page: pa.Table, blocks: pa.Table) -> pa.Table:
        return _score(next(_decode_pages(page.to_batches())), blocks, order)

    schema = StructType.fromDDL(
        "lang string, n_repeats long, log_probabilities array<double>"
    )
    schema.add("key", pages.schema["keys"].dataType.elementType)
    return (
        pages.groupBy("page")
        .cogroup(lookup_results.groupBy("page"))
        .applyInArrow(score_page, schema)
    )


def _encode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, PAGE_BYTES):
        vocabulary, codes, bounds = split_words(batch["text"])
        symbol_table = pa.concat_arrays(
            [pa.array(_MARKS), vocabulary.cast(pa.string())]
        )
        marker_codes = np.tile(np.arange(len(_MARKS)), len(batch))
        symbols = np.insert(
            codes + len(_MARKS), bounds.repeat(2)[1:-1], marker_codes
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "langs": _to_single_list_array(batch["lang"]),
                "hashes": [_hashes(symbol_table).tobytes()],
                "shapes": [
                    pa.compress(
                        _hash_word_shapes(symbol_table).tobytes(), "zstd", asbytes=True
                    )
                ],
                "n_symbols": [len(symbols)],
                "symbols": [pa.compress(symbols.tobytes(), "zstd", asbytes=True)],
                "keys": _to_single_list_array(batch["key"]),
            }
        )


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape, e.g. " Aa," for "Hello,". The space avoids collisions with words."""
    validity, offsets, data = words.buffers()
    # Normalize ASCII letters and digits, then deduplicate so the regexes run once per distinct form.
    buffers = [
        validity,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_ASCII_SHAPE_TABLE)),
    ]
    normalized = pa.Array.from_buffers(
        words.type, len(words), buffers
    ).dictionary_encode()
    shapes = normalized.dictionary
    for pattern, replacement in _SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    return _hashes(pc.binary_join_element_wise("", shapes, " "))[
        normalized.indices.to_numpy()
    ]


def _hashes(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(encoded))


def _extend_keys(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Mix each key's bits bijectively and add a hash. The results are as uniform as the hashes."""
    mixed = _mix_bits(keys)
    mixed += hashes
    return mixed


def _mix_bits(keys: np.ndarray) -> np.ndarray:
    mixed = keys >> 32
    mixed ^= keys
    mixed *= _HASH_MULTIPLIER
    return mixed


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _decompress_array(packed: pa.BinaryScalar, count: int, dtype: type) -> np.ndarray:
    n_bytes = count * np.dtype(dtype).itemsize
    return np.frombuffer(pa.decompress(packed.as_buffer(), n_bytes, "zstd"), dtype)


class _Page:
    """A decoded page. Texts are enclosed in START and END, and implicitly left-padded with START."""

    def __init__(self, row: pa.StructScalar):
        self.row = row
        langs = row["langs"].values.dictionary_encode()
        self.langs = _hashes(langs.dictionary)[langs.indices.to_numpy()]
        self.seeds = _mix_bits(self.langs)
        self.hashes = np.frombuffer(row["hashes"].as_py(), np.uint64)
        self.shapes = _decompress_array(row["shapes"], len(self.hashes), np.uint64)
        self.symbols = _decompress_array(
            row["symbols"], row["n_symbols"].as_py(), np.int32
        )
        self.is_predicted = self.symbols != _MARKS.index(START)
        self.starts = np.flatnonzero(~self.is_predicted)
        self.bounds = np.append(self.starts, len(self.symbols))

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Repeat each text's value for every symbol in that text."""
        return per_text.repeat(np.diff(self.bounds))

    def before(self, per_symbol: np.ndarray) -> np.ndarray:
        """Lag values by one symbol within each text. START markers keep their own value."""
        shifted = np.empty_like(per_symbol)
        shifted[1:] = per_symbol[:-1]
        shifted[self.starts] = per_symbol[self.starts]
        return shifted

    def levels(self, order: int) -> Iterator[np.ndarray]:
        """Yield the keys of the n-grams ending at each symbol, for lengths 0 to `order`."""
        keys = self.spread(self.langs)
        hashes = self.hashes.take(self.symbols)
        yield keys
        for length in range(1, order + 1):
            keys = (
                self.before(_mix_bits(keys)) if length > 1 else self.spread(self.seeds)
            )
            keys += hashes
            yield keys

    def questions(self, order: int) -> Iterator[np.ndarray]:
        """Yield lookup keys: count-of-counts and language per text, shape and n-grams per symbol."""
        yield from (
            _count_of_counts_keys(self.langs, length) for length in range(1, order + 1)
        )
        yield self.langs
        yield self.spread(self.seeds) + self.shapes.take(self.symbols)
        yield from islice(self.levels(order), 1, None)


def _count_of_counts_keys(langs: np.ndarray, length: int) -> np.ndarray:
    """Return each language's count-of-counts key for n-grams of the given length.

    The entry holds the number of distinct n-grams, and how many have a count of 1, 2, 3 and 4.
    """
    return langs + length


def _decode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[_Page]:
    return (_Page(row) for batch in batches for row in batch.to_struct_array())


def _emit_ngram_blocks(
    batches: Iterator[pa.RecordBatch], order: int, shards: int, wave: int, waves: int
) -> Iterator[pa.RecordBatch]:
    for page in _decode_pages(batches):
        ngram_keys, *attributes, frequencies = map(
            np.concatenate, zip(*_ngram_occurrences(page, order, wave, waves))
        )
        idx, frequencies = key_blocks.sum_by_key(
            _extend_keys(ngram_keys, attributes[0]), frequencies
        )
        sort_idx, ngram_keys = key_blocks.sort_keys(ngram_keys[idx])
        idx = idx[sort_idx]
        rows = np.column_stack(
            [*(attribute[idx] for attribute in attributes), frequencies[sort_idx]]
        )
        yield from key_blocks.partition_by_shard(ngram_keys, rows, shards).to_batches()


def _ngram_occurrences(
    page: _Page, order: int, wave: int, waves: int
) -> Iterator[list[np.ndarray]]:
    """Yield columns of n-gram key, variant key, context key, count-of-counts key and frequency.

    Highest-order n-grams and those at the start of a text use raw frequencies. The others use
    Kneser-Ney continuation counts: the number of distinct variants, i.e. one-symbol left
    extensions. A shape's variants are its words; it has no context or count-of-counts key. Fields
    that do not apply are zero.
    """
    keys = list(page.levels(max(order - 1, 1)))

    def get_keys(idx: np.ndarray, length: int) -> np.ndarray:
        if length < len(keys):
            return keys[length][idx]
        return _extend_keys(keys[-1][idx - 1], page.hashes[page.symbols[idx]])

    for length in range(1, order + 1):
        # Unigrams all share the empty context, so assign them to waves by their own keys.
        in_wave = (
            keys[max(length - 1, 1)].astype(np.uint8) * np.uint16(waves)
        ) >> 8 == wave
        idx = np.flatnonzero(
            (page.before(in_wave) if length > 1 else in_wave) & page.is_predicted
        )
        langs = keys[0][idx]
        ngram_keys = get_keys(idx, length)
        context_keys = keys[length - 1][idx - 1]
        uses_raw_count = np.full(len(idx), length == order)
        for lag in range(1, length):
            uses_raw_count |= ~page.is_predicted.take(idx - lag, mode="clip")
        variant_keys = np.where(
            uses_raw_count,
            0,
            get_keys(idx, length + 1) if length < order else ngram_keys,
        )
        yield [
            ngram_keys,
            variant_keys,
            context_keys,
            _count_of_counts_keys(langs, length),
            uses_raw_count,
        ]
        if length == 1:
            is_word = page.symbols[idx] != _MARKS.index(END)
            shape_keys = _extend_keys(langs, page.shapes[page.symbols[idx]])[is_word]
            zeros = np.zeros_like(shape_keys)
            yield [shape_keys, ngram_keys[is_word], zeros, zeros, zeros.astype(bool)]


def _count_ngrams(occurrences: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Count one shard's n-grams and their contributions to context and count-of-counts entries."""
    ngram_keys, attributes = key_blocks.concat_blocks(occurrences)
    distinct_idx, frequencies = key_blocks.sum_by_key(
        _extend_keys(ngram_keys, attributes[:, 0]), attributes[:, -1].copy()
    )
    idx, counts = key_blocks.sum_by_key(
        ngram_keys[distinct_idx], np.maximum(frequencies, 1)
    )
    idx = distinct_idx[idx]
    ngram_stats = np.pad(counts[:, None], ((0, 0), (0, len(VALUE_FIELDS) - 1)))
    has_context = attributes[idx, 2] != 0
    _, context_keys, count_of_counts_keys, _ = attributes.take(
        idx[has_context], axis=0
    ).T
    counts = counts[has_context]
    # The count of the empty n-gram is the vocabulary size.
    is_unigram = count_of_counts_keys == context_keys + 1
    context_stats = np.column_stack(
        [is_unigram, counts, counts == 1, counts == 2, counts > 2]
    )
    count_of_counts = np.column_stack(
        [counts > 0, *(counts == k for k in (1, 2, 3, 4))]
    )
    parts = (
        (ngram_keys[idx], ngram_stats),
        _sum_values_by_key(context_keys, context_stats),
        _sum_values_by_key(count_of_counts_keys, count_of_counts),
    )
    return _sum_values_by_key(*map(np.concatenate, zip(*parts)))


def _sum_values_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx, sums = key_blocks.sum_by_key(keys, values)
    return keys[idx], sums


def _emit_lookup_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for page in _decode_pages(batches):
        keys = np.concatenate(list(page.questions(order)))
        keys.sort()
        keys = keys[run_starts(keys)]
        blocks = key_blocks.partition_by_shard(
            keys, np.empty((len(keys), 0), np.uint8), shards
        )
        page_ids = pa.repeat(page.row["page"], len(blocks))
        yield from blocks.append_column("page", page_ids).to_batches()


def _resolve_lookup_requests(entries: pa.Table, requests: pa.Table) -> pa.Table:
    """Replace each requested key with its values from the shard's single block of `entries`."""
    keys, values = np.zeros(1, np.uint64), np.zeros((1, len(VALUE_FIELDS)), np.uint8)
    if len(entries) and len(requests):
        keys, values = key_blocks.concat_blocks(entries)
    values = np.pad(values, ((0, 1), (0, 0)))

    def resolve_block(block: pa.BinaryScalar) -> bytes:
        requested_keys, _ = key_blocks.decode_block(block.as_buffer())
        idx = np.searchsorted(keys, requested_keys)
        idx[keys.take(idx, mode="clip") != requested_keys] = len(keys)
        return key_blocks.encode_block(requested_keys[:0], values.take(idx, axis=0))

    blocks = pa.array(map(resolve_block, requests["block"]), pa.binary())
    return requests.drop_columns("block").append_column("block", blocks)


def _unpack_lookup_results(
    page: _Page, lookup_results: pa.Table, order: int
) -> Iterator[np.ndarray]:
    """Yield the model values for each key array in `page.questions`, with one row per key.

    Shapes and highest-order n-grams have no continuations, so only their count is returned.
    """
    lookup_keys = list(page.questions(order))
    # Keys up to and including unigrams repeat so often that it is faster to deduplicate before sorting.
    n_encoded = len(lookup_keys) - (order - 1)
    encoded = [pa.array(keys).dictionary_encode() for keys in lookup_keys[:n_encoded]]
    lookup_keys[:n_encoded] = (keys.dictionary.to_numpy() for keys in encoded)
    ranks = key_blocks.dense_ranks(np.concatenate(lookup_keys))
    columns = np.ascontiguousarray(
        key_blocks.concat_blocks(lookup_results.sort_by("shard"))[1].T
    )
    for group, idx in enumerate(
        np.split(ranks, np.cumsum(list(map(len, lookup_keys[:-1]))))
    ):
        is_count_only = group in (n_encoded - 2, len(lookup_keys) - 1)
        values = (columns[:1] if is_count_only else columns).take(idx, axis=1)
        if group < n_encoded:
            values = values.take(encoded[group].indices.to_numpy(), axis=1)
        yield values.T


def _estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate each row's modified Kneser-Ney discounts for counts of 0, 1, 2 and 3+."""
    n_k = count_of_counts[:, 1:].astype(np.float64)
    k = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = n_k[:, :1] / (n_k[:, :1] + 2 * n_k[:, 1:2])
        estimates = k - (k + 1) * scale * (n_k[:, 1:] / n_k[:, :-1])
    is_valid = (n_k > 0).all(axis=1) & (estimates > 0).all(axis=1)
    return np.pad(
        np.where(is_valid[:, None], estimates, _FALLBACK_DISCOUNTS), ((0, 0), (1, 0))
    )


def _score(page: _Page, lookup_results: pa.Table, order: int) -> pa.Table:
    values = _unpack_lookup_results(page, lookup_results, order)
    discounts_by_order = [_estimate_discounts(next(values)) for _ in range(order)]
    context_stats = next(values)
    vocab_size = np.where(
        context_stats[:, 0] > 0, context_stats[:, 0].astype(np.float64), np.nan
    )
    shape_probs = np.maximum(next(values)[:, 0], 1) / page.spread(vocab_size)
    probs = page.spread(1 / (vocab_size + 1))
    for length, (discounts, ngram_stats) in enumerate(
        zip(discounts_by_order, values), 1
    ):
        count = ngram_stats[:, 0]
        context_count, total, n1, n2, n3_plus = context_stats.T
        if length == 1:
            np.multiply(probs, shape_probs, out=probs, where=count == 0)
            backoff_mass, total = map(
                page.spread,
                ((discounts[:, 1:] * context_stats[:, 2:]).sum(axis=1), total),
            )
        else:
            is_known = context_count > 0
            is_known[page.starts] = vocab_size > 0
            is_implicit_singleton = is_known & (total == 0)
            continuations = enumerate([n1 + is_implicit_singleton, n2, n3_plus], 1)
            backoff_mass = sum(
                page.spread(discounts[:, k]) * n_k for k, n_k in continuations
            )
            backoff_mass = page.before(backoff_mass)
            total = page.before(total + is_implicit_singleton)
        row_offsets = page.spread(np.arange(0, discounts.size, discounts.shape[1]))
        discounted_count = count - discounts.take(
            row_offsets + np.minimum(count, 3).astype(np.int8)
        )
        np.divide(
            discounted_count + backoff_mass * probs, total, out=probs, where=total > 0
        )
        context_stats = ngram_stats
    log_probs = pa.array(np.log(probs[page.is_predicted]), from_pandas=True)
    bounds = page.bounds - np.arange(len(page.bounds))
    is_repeat = page.is_predicted & (page.symbols == page.before(page.symbols))
    return pa.table(
        {
            "lang": page.row["langs"].values,
            "n_repeats": np.add.reduceat(is_repeat, page.bounds[:-1], dtype=np.int64),
            "log_probabilities": pa.ListArray.from_arrays(bounds, log_probs),
            "key": page.row["keys"].values,
        }
    )
