from collections import Counter

import numpy as np
import pytest

from marketmill.llm import key_blocks


@pytest.fixture(params=[0, 1, 3000])
def keys(request):
    """Return shuffled keys, including duplicates and keys that differ only in their low-order bits."""
    rng = np.random.default_rng(7)
    base_keys = rng.integers(2**64, size=request.param, dtype=np.uint64)
    return rng.permutation(
        np.concatenate([base_keys, base_keys[::3], base_keys[::5] ^ np.uint64(5)])
    )


def test_keys_are_sorted_and_ranked_exactly(keys):
    sort_indices, sorted_keys = key_blocks.sort_keys(keys)
    assert sorted(sort_indices) == list(range(len(keys)))
    assert keys[sort_indices].tolist() == sorted_keys.tolist() == sorted(keys.tolist())
    assert (
        key_blocks.dense_ranks(keys).tolist()
        == np.unique(keys, return_inverse=True)[1].tolist()
    )


def test_sum_by_key_does_not_overflow_input_dtype(keys):
    key_indices, sums = key_blocks.sum_by_key(
        keys, np.full((len(keys), 2), [200, 1], np.uint8)
    )
    expected = {
        key: [200 * count, count] for key, count in Counter(keys.tolist()).items()
    }
    assert list(zip(keys[key_indices].tolist(), sums.tolist())) == sorted(
        expected.items()
    )


def test_block_encoding_round_trip(keys):
    keys, values = np.sort(keys), np.column_stack([keys >> 50, keys >> 60])
    decoded_keys, decoded_values = key_blocks.decode_block(
        key_blocks.encode_block(keys, values)
    )
    assert (decoded_keys.tolist(), decoded_values.tolist()) == (
        keys.tolist(),
        values.tolist(),
    )
