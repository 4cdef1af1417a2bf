"""An FM-index over short word sequences, each tagged by document (Ferragina and Manzini, 2000).

The text and its suffix array are discarded once the index is built. The index stores the
Burrows-Wheeler transform in a bit-packed wavelet tree, plus the suffix interval hierarchy, which
allows a failed match to be shortened instead of restarted (Ohlebusch, Gog and Kügel, 2010).
"""

from __future__ import annotations

import numpy as np

from marketmill.llm.batches import lengths_to_bounds

_END_SYMBOL = 0
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, in the wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray):
        self.largest = int(symbols.max())
        self._levels = []
        for bit in range(self.largest.bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            padded = np.append(is_set, np.zeros(64 - len(is_set) % 64, bool))
            words = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = lengths_to_bounds(np.bitwise_count(words))
            self._levels.append((words, ones_before, len(symbols) - ones_before[-1]))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping)."""
        for bit, (words, ones_before, zeros) in enumerate(self._levels):
            word = positions >> 6
            ones = ones_before[word] + np.bitwise_count(
                words[word] & _LOW_BIT_MASKS[positions & 63]
            )
            positions = positions - ones
            positions += (symbols >> bit & 1) * (zeros + ones - positions)
        return positions


class FMIndex:
    """An index over the non-negative integer sequences `words[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray):
        text = np.insert(words + 1, bounds[1:], _END_SYMBOL)
        max_length = int(np.diff(bounds).max())
        suffixes = _build_suffix_array(text, max_length)
        self._rows = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._depth = _build_lcp_array(text, suffixes)
        self._owners, doc_ranks = np.unique(doc_ids, return_inverse=True)

        # For each boundary between two rows, store the deepest interval that spans it and the
        # minimum document ranks of the widest intervals that start and end there.
        self._spanning = np.zeros((2, self._rows + 1), np.int32)
        self._first_owner = np.zeros(
            (2, self._rows + 1), np.min_scalar_type(len(self._owners))
        )
        boundaries = np.arange(self._rows + 1)
        min_ranks = np.repeat(doc_ranks, np.diff(bounds) + 1)[suffixes]
        for depth in range(max_length + 1, -1, -1):
            is_outer = self._depth[boundaries] < depth
            outer = boundaries[is_outer]
            interval = np.cumsum(is_outer)[~is_outer]
            self._spanning[:, boundaries[~is_outer]] = (
                outer[interval - 1],
                outer[interval],
            )
            min_ranks = np.minimum.reduceat(min_ranks, np.flatnonzero(is_outer)[:-1])
            boundaries = outer
            self._first_owner[0, boundaries[:-1]] = self._first_owner[
                1, boundaries[1:]
            ] = min_ranks

    def matching_statistics(
        self, words: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length starting at each word, among documents with smaller ids.

        The backward search is vectorized across all sequences, one word per step.
        """
        match_lengths = np.zeros(len(words), np.int32)
        n_earlier_docs = np.searchsorted(self._owners, doc_ids)
        sequence = np.flatnonzero(np.diff(bounds))
        pos = bounds[sequence + 1] - 1
        length = np.zeros(len(sequence), np.int32)
        interval = np.repeat([[0], [self._rows]], len(sequence), axis=1)
        while len(sequence):
            symbols = words[pos].astype(np.int64) + 1
            extended = self._transform.sorted_position(symbols, interval)
            side, boundary = self._parent_border(extended)
            can_extend = (extended[0] < extended[1]) & (
                symbols <= self._transform.largest
            )
            can_extend &= self._first_owner[side, boundary] < n_earlier_docs[sequence]
            to_shorten = np.flatnonzero(~can_extend & (length > 0))
            _, boundary = self._parent_border(interval[:, to_shorten])
            interval = np.where(can_extend, extended, interval)
            interval[:, to_shorten] = self._spanning[:, boundary]
            length += can_extend
            length[to_shorten] = self._depth[boundary]
            match_lengths[pos] = length
            pos -= 1
            pos[to_shorten] += 1
            active = np.flatnonzero(pos >= bounds[sequence])
            sequence = sequence[active]
            pos = pos[active]
            length = length[active]
            interval = interval.take(active, axis=1)
        return match_lengths

    def _parent_border(self, interval: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the side and position of the endpoint that lies inside each interval's parent."""
        is_upper = self._depth[interval[1]] > self._depth[interval[0]]
        return is_upper.astype(int), np.where(is_upper, interval[1], interval[0])


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by at least `depth` symbols, packing as many ranks as fit into each int64."""
    ranks, prefix_len = text.astype(np.int64), 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = 63 // bits
        padded = np.append(ranks, np.zeros(ranks_per_key * prefix_len, np.int64))
        keys = np.zeros(len(text), np.int64)
        for i in range(ranks_per_key):
            keys = keys << bits | padded[i * prefix_len : i * prefix_len + len(text)]
        prefix_len *= ranks_per_key
        if prefix_len >= depth:
            return np.argsort(keys)
        _, ranks = np.unique(keys, return_inverse=True)


def _build_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return longest common prefix lengths of adjacent sorted suffixes, with -1 at both ends."""
    lcp = np.zeros(len(suffixes) + 1, np.int16)
    lcp[[0, -1]] = -1
    boundary = np.arange(1, len(suffixes))
    previous = suffixes[:-1]
    current = suffixes[1:]
    while len(boundary):
        symbols = text[previous]
        matches = np.flatnonzero((symbols == text[current]) & (symbols != _END_SYMBOL))
        boundary = boundary[matches]
        previous = previous[matches] + 1
        current = current[matches] + 1
        lcp[boundary] += 1
    return lcp
