import random
import re
from collections import Counter

from pyspark.sql import functions as F

from marketmill.llm import quality_rules, queries
from tests.llm.corpora import (
    assert_carries_other_columns,
    row_counts,
    make_corpus,
    edge_case_rows,
    generate_text,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_metrics(doc_id, text):
    words = split_words(text)
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = list(filter(split_words, (text or "").split("\n")))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(4)
    fragments = ["a ", "b ", "b\n", "\n", " \n", "#é| ", " \t"]
    rows = edge_case_rows() + [
        (i, "".join(rng.choices(fragments, k=3 * i))) for i in range(60)
    ]
    cleaned_df = quality_rules.clean_lines(
        make_corpus(spark, rows).withColumn("n_words", F.lit("old"))
    )
    assert row_counts(cleaned_df, *METRIC_COLUMNS, "base_failed") == Counter(
        reference_metrics(*row) for row in rows
    )
    assert cleaned_df.filter("base_failed and kept").isEmpty()
    assert_carries_other_columns(cleaned_df)


def test_each_rule_removes_matching_lines(spark):
    valid_lines = [
        generate_text(1, 60),
        "",
        '  She asked, "Is 3 > 2?"\r',
        "这是一个句子。",
    ]
    invalid_lines = [
        "© 2020. All Rights Reserved.",
        "Home | Shop | About | Help.",
        "» Read more...",
        "no end to this",
        "BUY!! THIS!! NOW!!",
    ]
    text = "\n".join([*invalid_lines[:2], *valid_lines, *invalid_lines[2:]])
    (row,) = quality_rules.clean_lines(make_corpus(spark, [(1, text)])).collect()
    assert (row.clean_text, row.kept) == ("\n".join(valid_lines), True)
    assert (
        row.n_boilerplate_lines,
        row.n_navigation_lines,
        row.n_punctuation_lines,
    ) == (1, 2, 2)
    assert row.lost_chars == len("".join(split_words(" ".join(invalid_lines))))


def test_rejects_document_only_if_over_half_of_chars_are_removed(spark):
    rows = [
        (n_removed, "a b c d e f g h i.\n" + "x" * n_removed) for n_removed in (10, 11)
    ]
    decisions = row_counts(
        quality_rules.clean_lines(make_corpus(spark, rows)), "doc_id", "kept"
    )
    assert set(decisions) == {(10, True), (11, False)}


def test_filter_decisions_match_labels(spark, large_dir):
    decisions_df = (
        queries.line_quality(spark, large_dir)
        .select("doc_id", "base_failed", "kept")
        .cache()
    )
    confusion_matrix = row_counts(
        decisions_df.filter("not base_failed").join(
            queries.read(spark, large_dir, "labels"), "doc_id"
        ),
        "quality",
        "kept",
    )
    assert (
        confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.02 * confusion_matrix[0, False]
    )


def test_empty_input(spark):
    assert quality_rules.clean_lines(make_corpus(spark, [])).isEmpty()
