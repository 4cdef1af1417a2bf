import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from marketmill.llm import simhash
from marketmill.llm.components import connected_components
from marketmill.llm.gray_index import GrayIndex, rank_to_gray_code
from tests.llm import corpora
from tests.llm.corpora import (
    row_counts,
    components,
    make_corpus,
    edge_case_rows,
    generate_text,
    min_non_null,
)


def reference_fingerprint(text):
    words = corpora.split_words(corpora.ascii_lower(text or ""))
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = ["one", "ONE", "two words", "now three words", "a b c d"]
    for cluster in range(12):
        words = generate_text(cluster, 300).split()
        for _ in range(60 if cluster == 0 else 8):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize("page_size, distance", [(2**14, 4), (3, 4), (2, 9), (8, 0)])
def test_components_match_brute_force(spark, rows, monkeypatch, page_size, distance):
    monkeypatch.setattr(simhash, "PAGE_SIZE", page_size)
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]
    assert distance == 0 or any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = Counter(
        (doc_id, fingerprint, min_non_null(rows[member][0] for member in component))
        for (doc_id, _), fingerprint, component in zip(
            rows, fingerprints, components(len(rows), edges)
        )
    )
    actual = simhash.near_duplicates(make_corpus(spark, rows), 4, distance).collect()
    assert (
        Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual)
        == expected
    )


def test_keeps_one_row_per_component(spark):
    deduped = simhash.drop_near_duplicates(
        make_corpus(spark, edge_case_rows() + [(7, "twice")] * 2)
    )
    assert row_counts(deduped, "doc_id") == Counter(
        (i,) for i in (-5, 7, 9001, 9004, 9005, 9006, None)
    )
    corpora.assert_carries_other_columns(deduped)


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("count", [10, 10**9, 10**12])
def test_fingerprints_at_hamming_distance_four_share_a_bucket(count):
    masks = simhash._build_bucket_masks(count, 4)
    rng = random.Random(count)
    for _ in range(2000):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped for mask in masks)


@pytest.mark.parametrize("bits", [12, 24, 64])
def test_index_matches_brute_force_components_with_fewer_edges_than_codes(bits):
    rng = np.random.default_rng(bits)
    ranks = np.unique(rng.integers(-(2 ** (bits - 1)), 2 ** (bits - 1), 1500))
    codes = rank_to_gray_code(ranks)
    neighbor_pairs = np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= 4)
    index = GrayIndex(ranks, np.array([len(ranks)]))
    src, dst = index.spanning_links(ranks, np.zeros(len(ranks), int), 4)
    position_by_code = {code: i for i, code in enumerate(codes)}
    edges = [(position_by_code[x], position_by_code[y]) for x, y in zip(src, dst)]
    assert components(len(codes), edges) == components(len(codes), neighbor_pairs)
    assert len(edges) < len(codes)


def test_connected_components_on_chain_and_star_graphs(spark):
    shuffled = random.Random(2).sample(range(100, 200), 100)
    edges = [*zip(range(99), range(1, 100)), *zip(shuffled, shuffled[1:])]
    edges += [(299, leaf) for leaf in range(200, 300)]
    nodes = spark.range(301).selectExpr("id as node", "-id as label")
    actual = connected_components(nodes, spark.createDataFrame(edges, "a long, b long"))
    assert dict(actual.collect()) == {
        node: -min(node // 100 * 100 + 99, 300) for node in range(301)
    }
