"""A hierarchical Hamming index over 64-bit codes in Gray order (Tang et al., EDBT 2015).

Adjacent codes in Gray order share most of their bits. Each node stores only the bits common to all
codes in its subtree that no ancestor already stores. A search accumulates the Hamming distance as
it descends and prunes a subtree as soon as the distance exceeds the threshold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from marketmill.llm.batches import lengths_to_bounds, concat_ranges
from marketmill.llm.components import union_sets

_FAN_OUT = 4
_VISITS_PER_STEP = 2**16


class _Level(NamedTuple):
    """One tree level. `members` holds offsets into the codes, `children` into the level below."""

    pattern: np.ndarray
    mask: np.ndarray
    members: np.ndarray
    children: np.ndarray | None


def rank_to_gray_code(ranks: np.ndarray) -> np.ndarray:
    """Convert positions in Gray order to Gray codes."""
    unsigned = ranks.view(np.uint64)
    return unsigned ^ (unsigned >> np.uint64(1))


class GrayIndex:
    """An index with one tree per page. `ranks` concatenates each page's ascending Gray ranks."""

    def __init__(self, ranks: np.ndarray, page_sizes: np.ndarray):
        self._ranks = ranks
        full_mask = ~np.zeros(len(ranks), np.uint64)
        level = _Level(
            rank_to_gray_code(ranks), full_mask, np.arange(len(ranks) + 1), None
        )
        self._levels = []
        n_nodes = page_sizes.astype(np.int64)
        while n_nodes.max() > 1:
            n_parents = -(-n_nodes // _FAN_OUT)
            starts = np.repeat(lengths_to_bounds(n_nodes)[:-1], n_parents)
            starts += _FAN_OUT * concat_ranges(np.zeros_like(n_parents), n_parents)
            children = np.append(starts, len(level.mask))
            ones = np.bitwise_and.reduceat(level.pattern & level.mask, starts)
            shared_mask = ones | np.bitwise_and.reduceat(
                ~level.pattern & level.mask, starts
            )
            residual_mask = level.mask & ~np.repeat(shared_mask, np.diff(children))
            self._levels.append(level._replace(mask=residual_mask))
            level = _Level(ones, shared_mask, level.members[children], children)
            n_nodes = n_parents
        self._levels.append(level)

    def spanning_links(
        self, ranks: np.ndarray, pages: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search each query's page for higher-ranked codes within Hamming distance `max_distance`.

        Returns pairs of codes forming a spanning forest of the matches. Subtrees already connected
        to the query are skipped, which avoids enumerating all pairs in a dense cluster.
        """
        distinct, code_ids = np.unique(
            np.concatenate([self._ranks, ranks]), return_inverse=True
        )
        indexed_ids, query_ids = np.split(code_ids, [len(self._ranks)])
        roots = np.arange(len(distinct))
        codes = rank_to_gray_code(ranks)
        common_roots = self._sole_roots(indexed_ids)
        frontier = np.stack([np.arange(len(ranks)), pages, np.zeros_like(pages)])
        stack = [(len(self._levels) - 1, frontier)]
        while stack:
            height, frontier = stack.pop()
            if frontier.shape[1] > _VISITS_PER_STEP:
                stack.append((height, frontier[:, _VISITS_PER_STEP:]))
            query, node, distances = frontier[:, :_VISITS_PER_STEP]
            level = self._levels[height]
            distances += np.bitwise_count(
                (codes[query] ^ level.pattern[node]) & level.mask[node]
            )
            is_candidate = (
                (distances <= max_distance)
                & (self._ranks[level.members[node + 1] - 1] > ranks[query])
                & (common_roots[height][node] != roots[query_ids[query]])
            )
            query = query[is_candidate]
            node = node[is_candidate]
            distances = distances[is_candidate]
            if height:
                counts = level.children[node + 1] - level.children[node]
                child_nodes = concat_ranges(level.children[node], counts)
                frontier = np.stack(
                    [query.repeat(counts), child_nodes, distances.repeat(counts)]
                )
                stack.append((height - 1, frontier))
            elif len(query):
                union_sets(roots, query_ids[query], indexed_ids[node])
                common_roots = self._sole_roots(roots[indexed_ids])
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        return rank_to_gray_code(distinct[linked]), rank_to_gray_code(
            distinct[roots[linked]]
        )

    def _sole_roots(self, roots: np.ndarray) -> list[np.ndarray]:
        """Return, per level, the union-find root shared by all of a node's codes, or -1 if none."""
        by_level = [roots]
        for level in self._levels[1:]:
            min_roots = np.minimum.reduceat(by_level[-1], level.children[:-1])
            max_roots = np.maximum.reduceat(by_level[-1], level.children[:-1])
            by_level.append(np.where(min_roots == max_roots, min_roots, -1))
        return by_level
