import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketmill.llm import substring_dedup
from marketmill.llm.batches import lengths_to_bounds
from marketmill.llm.fm_index import FMIndex
from tests.llm.corpora import (
    assert_carries_other_columns,
    row_counts,
    make_corpus,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.test_scaling import LARGE_SCALE_CONF, largest_task_share, explain_plan

OWNED_SEQUENCES = st.lists(
    st.tuples(st.integers(-2, 4), st.lists(st.integers(0, 4), min_size=1, max_size=25)),
    min_size=1,
    max_size=8,
)


def reference_substring_dedup(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    ranked = [
        (float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank = {
        ngram: rank
        for rank, words in sorted(ranked)[::-1]
        for _, ngram in enumerate_ngrams(words)
    }
    for (doc_id, _), (rank, words) in zip(rows, ranked):
        starts = [
            start for start, ngram in enumerate_ngrams(words) if min_rank[ngram] < rank
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), remaining_words


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    passages = [generate_text(f"passage {n}", n) for n in (5, 12, 13, 14, 30, 80)]
    texts = [
        " ".join(
            rng.choice([*passages, generate_text(rng.random(), 9)]) for _ in range(4)
        )
        for _ in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(10)]
    texts += ["la " * 12, "la " * 13, "la " * 500] + [passages[-1]] * 30
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "window, block_bytes, hot_segments",
    [(13, 2**22, 10_000), (13, 20_000, 5), (50, 100_000, 20), (1, 100_000, 100)],
)
def test_dedup_matches_reference_implementation(
    spark, rows, window, block_bytes, hot_segments
):
    cleaned = substring_dedup.remove_duplicate_substrings(
        make_corpus(spark, rows), window, block_bytes, hot_segments
    )
    actual = (
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text)))
        for r in cleaned.collect()
    )
    assert Counter(actual) == Counter(reference_substring_dedup(rows, window))


def test_preserves_whitespace_and_reports_removed_spans(spark):
    rows = [(1, " a  b\nc "), (2, "é\ta b c\n\ny\na b c\n"), (3, None), (4, "a b c")]
    cleaned = substring_dedup.remove_duplicate_substrings(
        make_corpus(spark, rows), window=3
    ).cache()
    assert {
        r.doc_id: (r.text, list(map(tuple, r.removed))) for r in cleaned.collect()
    } == {
        1: (" a  b\nc ", []),
        2: ("é\ty\n", [(1, 3), (5, 3)]),
        3: (None, []),
        4: ("", [(0, 3)]),
    }
    assert_carries_other_columns(cleaned)


def test_duplicate_rows_do_not_cause_skew_and_text_is_shuffled_once(spark, settings):
    rows = [
        (2, generate_text(0, 40)) if i % 3 == 0 else (i, generate_text(i, 40))
        for i in range(3000)
    ]
    with settings({**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "16"}):
        cleaned = substring_dedup.remove_duplicate_substrings(
            make_corpus(spark, rows, 40), block_bytes=10_000
        )
        assert largest_task_share(cleaned.select("doc_id", "text")) < 0.25
        assert len(cleaned.collect()) == len(rows)
        assert explain_plan(cleaned).count("ReusedExchange") == 2


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_input_shorter_than_window_is_unchanged(spark, rows):
    cleaned = substring_dedup.remove_duplicate_substrings(make_corpus(spark, rows))
    assert row_counts(cleaned, "doc_id", "text") == Counter(rows)


@given(OWNED_SEQUENCES, OWNED_SEQUENCES)
@settings(deadline=None, max_examples=200)
def test_matching_statistics_return_longest_match_among_lower_owner_ids(
    indexed, queries
):
    def to_arrays(entries):
        owners, sequences = zip(*entries)
        return (
            np.concatenate(sequences),
            lengths_to_bounds(list(map(len, sequences))),
            np.array(owners),
        )

    def to_string(sequence):
        return "".join(map(str, sequence))

    expected = []
    for owner, sequence in queries:
        earlier_text = " ".join(
            to_string(other) for rank, other in indexed if rank < owner
        )
        for suffix in (to_string(sequence[i:]) for i in range(len(sequence))):
            expected.append(
                max(n for n in range(len(suffix) + 1) if suffix[:n] in earlier_text)
            )
    assert (
        FMIndex(*to_arrays(indexed)).matching_statistics(*to_arrays(queries)).tolist()
        == expected
    )
