"""Encode sorted 64-bit keys and their numeric value rows as one binary block per key-range shard.

Storing one Spark row per n-gram takes many times the space of the source text. Within a block, keys
are delta-encoded and small counts compress to almost nothing.
"""

from __future__ import annotations

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa

from marketmill.llm.batches import run_starts

SCHEMA = "shard long, block binary"
# Header fields: key count, row count, values per row, bytes per value.
_HEADER_FORMAT = "<IIBB"
# The low half of each delta is effectively random, so it is stored uncompressed. The high half is
# split into byte planes and compressed.
_HALF_BYTES = 4


def encode_block(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Encode keys and values as one block. If `keys` is empty, rows are identified by position."""
    deltas = keys.copy()
    deltas[1:] -= keys[:-1]
    dtype = np.min_scalar_type(values.max(initial=0))
    half_size = len(keys) * _HALF_BYTES
    payload = np.empty(half_size + values.size * dtype.itemsize, np.uint8)
    high_bytes = deltas.view(np.uint8).reshape(-1, 2 * _HALF_BYTES).T[_HALF_BYTES:]
    payload[:half_size].reshape(high_bytes.shape)[:] = high_bytes
    payload[half_size:].view(dtype).reshape(values.shape)[:] = values
    header = struct.pack(_HEADER_FORMAT, len(keys), *values.shape, dtype.itemsize)
    return b"".join([header, deltas.astype(np.uint32), pa.compress(payload, "zstd")])


def decode_block(block: bytes | pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into keys and values. Values use the narrowest dtype that fits them."""
    n_keys, n_rows, n_cols, itemsize = struct.unpack_from(_HEADER_FORMAT, block)
    body = memoryview(block)[struct.calcsize(_HEADER_FORMAT) :]
    half_size = n_keys * _HALF_BYTES
    payload = np.frombuffer(
        pa.decompress(body[half_size:], half_size + n_rows * n_cols * itemsize, "zstd"),
        np.uint8,
    )
    deltas = np.frombuffer(body, np.uint32, n_keys).astype(np.uint64)
    for offset, high_bytes in enumerate(
        payload[:half_size].reshape(_HALF_BYTES, n_keys), _HALF_BYTES
    ):
        if high_bytes.any():
            deltas.view(np.uint8)[offset :: 2 * _HALF_BYTES] = high_bytes
    return np.cumsum(deltas, out=deltas), payload[half_size:].view(
        f"u{itemsize}"
    ).reshape(n_rows, n_cols)


def partition_by_shard(keys: np.ndarray, values: np.ndarray, shards: int) -> pa.Table:
    """Range-partition sorted keys and their values into one `SCHEMA` row per non-empty shard."""
    shard = ((keys >> 32) * shards) >> 32
    starts = run_starts(shard)
    blocks = [
        encode_block(keys[a:b], values[a:b]) for a, b in pairwise([*starts, len(keys)])
    ]
    return pa.table(
        {"shard": shard[starts].view(np.int64), "block": pa.array(blocks, pa.binary())}
    )


def concat_blocks(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode one or more blocks and concatenate their keys and values."""
    blocks = [decode_block(block.as_buffer()) for block in table["block"]]
    return blocks[0] if len(blocks) == 1 else tuple(map(np.concatenate, zip(*blocks)))


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the sorted keys.

    `sort` is several times faster than `argsort`, so each index is packed into its key's low bits.
    The rare keys that differ only in those bits are re-sorted afterwards.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    ordered = keys.take(order)
    for prefix in np.unique(ordered[1:][ordered[1:] < ordered[:-1]] & ~index_mask):
        group = slice(
            ordered.searchsorted(prefix),
            ordered.searchsorted(prefix | index_mask, "right"),
        )
        order[group] = order[group][ordered[group].argsort()]
        ordered[group].sort()
    return order, ordered


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key."""
    order, ordered = sort_keys(keys)
    ranks = np.zeros(len(keys), np.int64)
    ranks[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return ranks


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one input index and the summed values for each distinct key, in key order."""
    order, ordered = sort_keys(keys)
    indices = order[run_starts(ordered)]
    sums = values.take(indices, axis=0).astype(
        np.min_scalar_type(values.sum()), copy=False
    )
    # Most keys are unique, so only aggregate the duplicates.
    duplicates = np.flatnonzero(ordered[1:] == ordered[:-1])
    group_ids = duplicates - np.arange(len(duplicates))
    starts = run_starts(group_ids)
    duplicate_values = values.take(order[duplicates + 1], axis=0)
    sums[group_ids[starts]] += np.add.reduceat(
        duplicate_values, starts, dtype=sums.dtype
    )
    return indices, sums
