import os
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketmill.llm import bin_plan, packing, tokens
from tests.llm.corpora import row_counts, make_corpus, edge_case_rows, generate_text


def expand_plan(plan):
    return [
        [
            length
            for length, count_per_bin in bin_group.contents
            for _ in range(count_per_bin)
        ]
        for bin_group in plan
        for _ in range(bin_group.count)
    ]


def optimal_bin_count(items, capacity):
    @cache
    def search(remaining_items, free_capacities):
        if not remaining_items:
            return len(free_capacities)
        placements = [(*free_capacities, capacity - remaining_items[0])] + [
            (
                *free_capacities[:i],
                free_capacity - remaining_items[0],
                *free_capacities[i + 1 :],
            )
            for i, free_capacity in enumerate(free_capacities)
            if free_capacity >= remaining_items[0]
        ]
        return min(
            search(remaining_items[1:], tuple(sorted(placement)))
            for placement in placements
        )

    return search(tuple(sorted(items, reverse=True)), ())


@given(st.lists(st.integers(2, 14) | st.integers(1, 30), max_size=10))
@settings(deadline=None, max_examples=500)
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_bins, remaining_counts = bin_plan.reduce_by_dominance(Counter(items), 30)
    bins = expand_plan(fixed_bins)
    assert sum(map(Counter, bins), Counter(remaining_counts)) == Counter(items)
    assert all(sum(contents) <= 30 for contents in bins)
    assert len(bins) + optimal_bin_count(
        Counter(remaining_counts).elements(), 30
    ) == optimal_bin_count(items, 30)


def test_dominance_reduction_fixes_bins_of_up_to_three_items():
    fixed_bins, _ = bin_plan.reduce_by_dominance(
        Counter([99, 80, 20, 45, 30, 24, 22, 19]), 100
    )
    assert expand_plan(fixed_bins)[:3] == [[99], [80, 20], [45, 30, 24]]


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
@settings(deadline=None)
def test_best_fit_decreasing_matches_per_item_reference(counts):
    loads = []
    for item in sorted(Counter(counts).elements(), reverse=True):
        best_fit_load = max((load for load in loads if load + item <= 40), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + item)
    bins = expand_plan(bin_plan.best_fit_decreasing(counts, 40))
    assert sorted(map(sum, bins)) == sorted(loads)
    assert sum(map(Counter, bins), Counter()) == counts


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_document_token_ids(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_PORTION_BYTES", 4000)
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 1000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = edge_case_rows() + [(i, generate_text(i, i)) for i in range(1, 150)]
    rows.append((0, "no break   ́accent J̌ İİ \x1c ǅ <|ENDOFTEXT|> 12 's"))
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for chunk_index, start in enumerate(range(0, len(token_ids), 256)):
            expected[doc_id, chunk_index, start, token_ids[start : start + 256]] += 1

    packed_df = packing.pack(
        tokens.tokenize_documents(make_corpus(spark, rows), path, 256, 1), 256
    ).cache()
    sequences = packing.assemble_sequences(packed_df).collect()
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequences
    }
    actual = Counter(
        (
            r.doc_id,
            r.piece,
            r.start,
            tuple(ids_by_sequence[r.sequence_id][r.offset : r.offset + r.length]),
        )
        for r in packed_df.collect()
    )
    assert actual == expected
    lengths = list(map(len, ids_by_sequence.values()))
    assert max(lengths) == 256 and sum(lengths) > 0.99 * 256 * len(ids_by_sequence)


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id position", "if(id < 1000, 7, id % 64 + 1) length"
    )
    single_partition_df, multi_partition_df = (
        packing.pack(chunks_df.repartition(n), 64) for n in (1, 9)
    )
    assert row_counts(single_partition_df, "*") == row_counts(multi_partition_df, "*")


def test_token_ids_are_checkpointed_only_once(spark):
    rng = np.random.default_rng(1)
    rows = [(1000 + n, rng.bytes(4 * (1000 + n))) for n in range(300)]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.rglob("*"))
    packed_df = packing.pack(
        spark.createDataFrame(rows, "length long, ids binary"), 4096
    )
    checkpoint_bytes = sum(
        path.stat().st_size
        for path in set(checkpoint_dir.rglob("*")) - existing_paths
        if path.is_file()
    )
    assert checkpoint_bytes < 1.3 * sum(len(token_ids) for _, token_ids in rows)
    assert sorted((row.length, bytes(row.ids)) for row in packed_df.collect()) == rows


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        packing.pack(spark.createDataFrame([(length,)], "length long"), 64)


def test_empty_input(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack(
        tokens.tokenize_documents(make_corpus(spark, []), path, 64, 1), 64
    ).isEmpty()
