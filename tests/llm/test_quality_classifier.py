import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketmill.llm import language_model, quality_classifier, queries
from marketmill.llm.ngram_pages import END, START
from tests.llm.corpora import (
    assert_carries_other_columns,
    row_counts,
    make_corpus,
    edge_case_rows,
    generate_text,
    split_words,
)


def reference_word_shape(word):
    return re.sub("[0-9]+", "0", re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", word)))


def reference_ngrams(text, order):
    padded = [START] * (order - 1) + split_words(text) + [END]
    return list(zip(*(padded[offset:] for offset in range(order))))


def reference_ngram_model(ngrams, order):
    """Return a function that computes n-gram probabilities with recursive modified Kneser-Ney smoothing."""
    counts = {order: Counter(ngrams)}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter()
        for ngram, count in counts[n + 1].items():
            counts[n][ngram[1:]] += count if ngram[1] == START else 1
    discounts = {}
    counts_by_context = defaultdict(list)
    for n, ngram_counts in counts.items():
        count_of_counts, discounts[n] = Counter(ngram_counts.values()), [0, 0.5, 1, 1.5]
        if all(count_of_counts[k] for k in (1, 2, 3, 4)):
            scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimates = [
                k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            discounts[n] = [0, *estimates] if min(estimates) > 0 else discounts[n]
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)
    shape_counts = Counter(reference_word_shape(word) for (word,) in counts[1])

    def probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        next_word_counts = counts_by_context[ngram[:-1]]
        discount = discounts[len(ngram)]
        count = counts[len(ngram)][ngram]
        if not next_word_counts:
            return probability(ngram[1:])
        backoff_mass = sum(
            discount[min(word_count, 3)] for word_count in next_word_counts
        )
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(next_word_counts)

    def shape_adjusted_probability(ngram):
        shape_frequency = max(shape_counts[reference_word_shape(ngram[-1])], 1) / len(
            counts[1]
        )
        return probability(ngram) * (1 if ngram[-1:] in counts[1] else shape_frequency)

    return shape_adjusted_probability


@pytest.mark.parametrize("order", [3, 4, 1])
def test_perplexities_match_reference(spark, settings, order):
    langs = ["en", "en", None]
    trusted_rows = [
        (i, generate_text(i, 80, vocabulary=900), langs[i % 3], "web")
        for i in range(45)
    ]
    texts = [generate_text(f"new {i}", 50, 900) for i in range(9)] + [
        None,
        "",
        "x x x 12:30 ?!",
        "the",
    ]
    eval_rows = [(i, text, langs[i % 3], "web") for i, text in enumerate(texts)]
    expected = {}
    for doc_id, text, lang, _ in eval_rows:
        train_texts = [row[1] for row in trusted_rows if row[2] == lang]
        train_ngrams = [
            ngram
            for train_text in train_texts
            for ngram in reference_ngrams(train_text, order)
        ]
        probabilities = list(
            map(
                reference_ngram_model(train_ngrams, order),
                reference_ngrams(text, order),
            )
        )
        expected[doc_id] = math.exp(
            -sum(map(math.log, probabilities)) / len(probabilities)
        )
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        model = language_model.train(make_corpus(spark, trusted_rows), order)
        docs_df = make_corpus(spark, [*eval_rows, (99, "unseen language", "xx", "web")])
        result_rows = model.perplexity(
            docs_df.withColumn("key", F.col("doc_id"))
        ).collect()
    perplexities = {row.key: row.perplexity for row in result_rows}
    assert perplexities.pop(99) is None
    assert perplexities == pytest.approx(expected, rel=1e-9)


def test_conditional_probabilities_sum_to_one(spark):
    rows = [(i, generate_text(i, 80, vocabulary=300)) for i in range(30)]
    model = language_model.train(make_corpus(spark, rows), order=3)
    vocabulary = {word for _, text in rows for word in split_words(text)}
    oov_words = {
        reference_word_shape(word).replace("a", "q").replace("A", "Q")
        for word in vocabulary
    } | {"?!"}
    contexts = ["", "of the", "never the", "never seen"]
    eval_rows = [
        (context, "en", f"{context} {next_word}")
        for context in contexts
        for next_word in [*vocabulary, *oov_words, ""]
    ]
    eval_df = spark.createDataFrame(eval_rows, "key string, lang string, text string")
    probability_sums = Counter()
    for row in model.probabilities(eval_df).collect():
        probability_sums[row.key] += math.exp(
            row.log_probabilities[len(split_words(row.key))]
        )
    assert dict(probability_sums) == pytest.approx(dict.fromkeys(contexts, 1.0))


def test_scores_are_independent_of_shard_count(spark, monkeypatch):
    docs_df = make_corpus(
        spark, [(i, generate_text(i, 20)) for i in range(12)]
    ).withColumn("key", F.col("doc_id"))
    model = language_model.train(docs_df.filter("doc_id < 3"))
    baseline_scores = dict(
        model.perplexity(docs_df).select("key", "perplexity").collect()
    )
    monkeypatch.setattr("marketmill.llm.ngram_pages._KEYS_PER_SHARD", 5)
    sharded_scores = dict(
        model.perplexity(docs_df).select("key", "perplexity").collect()
    )
    assert len(baseline_scores) == 12 and sharded_scores == pytest.approx(
        baseline_scores, rel=1e-9
    )


def test_scores_are_independent_of_wave_count(spark, monkeypatch):
    rows = [
        (i, generate_text(i, 60, vocabulary=200), "en" if i else "de", "web")
        for i in range(20)
    ]
    docs_df = make_corpus(spark, rows).withColumn("key", F.col("doc_id"))

    def train_and_score():
        model = language_model.train(docs_df.filter("doc_id < 12"))
        return dict(model.perplexity(docs_df).select("key", "perplexity").collect())

    baseline_scores = train_and_score()
    monkeypatch.setattr(language_model, "_SYMBOLS_PER_WAVE", 300)
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_WAVE", 3000)
    monkeypatch.setattr("marketmill.llm.ngram_pages._KEYS_PER_SHARD", 400)
    assert len(baseline_scores) == 20 and train_and_score() == baseline_scores


def test_classify_checkpoints_are_smaller_than_input_text(spark):
    rows = [(i, generate_text(i, 2000, vocabulary=900)) for i in range(40)]
    docs_df = make_corpus(spark, rows)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.rglob("*"))
    existing_tables = spark.catalog.listTables()
    predictions_df = quality_classifier.classify(docs_df, docs_df)
    checkpoint_bytes = sum(
        path.stat().st_size
        for path in set(checkpoint_dir.rglob("*")) - existing_paths
        if path.is_file()
    )
    assert checkpoint_bytes < sum(len(text) for _, text in rows) / 4
    assert (
        predictions_df.count() == 40 and spark.catalog.listTables() == existing_tables
    )


def test_rejects_corrupted_text_with_valid_word_shapes(spark):
    trusted_df = make_corpus(
        spark, [(i, generate_text(i, 100, vocabulary=300)) for i in range(120)]
    )
    clean_text = generate_text("new", 100, vocabulary=300)
    # Synthetic text, deliberately corrupted for this test.
    misspelled_text = re.sub("[A-Za-z]{4,}", lambda match: match[0] + "qx", clean_text)
    docs_df = make_corpus(
        spark, [(1, clean_text), (2, misspelled_text), (3, "the " * 100)]
    )
    predictions_df = quality_classifier.classify(docs_df, trusted_df)
    assert dict(predictions_df.select("doc_id", "kept").collect()) == {
        1: True,
        2: False,
        3: False,
    }


def test_accuracy_on_held_out_labels(spark, large_dir):
    docs_df, labels_df = (
        queries.read(spark, large_dir, name) for name in ("documents", "labels")
    )
    trusted_df = quality_classifier.select_trusted_documents(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    )
    predictions_df = quality_classifier.classify(docs_df, trusted_df).join(
        labels_df, "doc_id"
    )
    keep_rates_df = (
        predictions_df.filter("doc_id % 2 = 1")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(kept)")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_drop_rejected_handles_edge_cases_and_corrupted_text(spark):
    trusted_df = make_corpus(spark, [(i, generate_text(i, 30 + i)) for i in range(120)])
    rng = random.Random(1)
    # Synthetic text, deliberately corrupted for this test.
    corrupted_texts = [
        " | ".join(generate_text(1, 50).split()),
        " ".join(f"{rng.random()}!!" for _ in range(50)),
    ]
    unseen_lang_rows = [
        (3, corrupted_texts[0], None, None),
        (4, corrupted_texts[0], "xx", "web"),
    ]
    docs_df = make_corpus(
        spark, [*enumerate(corrupted_texts), *unseen_lang_rows, *edge_case_rows()]
    )
    accepted_df = quality_classifier.drop_rejected(docs_df, trusted_df).cache()
    expected_ids = [9004, 9006, 9006, 9006, -5, None, None]
    assert row_counts(accepted_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )
    assert_carries_other_columns(accepted_df)


@pytest.mark.parametrize("n_common, n_rare", [(400, 6), (2, 0)])
def test_classifies_low_resource_languages(spark, n_common, n_rare):
    vowels = {"en": "aeiou", "rare": "uoaei", "unseen": "yyyyy"}

    def generate_lang_text(seed, lang):
        return generate_text(seed, 100, vocabulary=300).translate(
            str.maketrans("aeiou", vowels[lang])
        )

    langs = ["en"] * n_common + ["rare"] * n_rare
    trusted_df = make_corpus(
        spark,
        [(i, generate_lang_text(i, lang), lang, "web") for i, lang in enumerate(langs)],
    )
    clean_rows = [(1, generate_lang_text("new", lang), lang, "web") for lang in vowels]
    # Synthetic text, deliberately corrupted for this test.
    corrupted_rows = [
        (0, text.replace(" ", "$$$ "), lang, source)
        for _, text, lang, source in clean_rows
    ]
    predictions = quality_classifier.classify(
        make_corpus(spark, clean_rows + corrupted_rows), trusted_df
    ).collect()
    assert all(row.threshold is not None for row in predictions)
    expected = [
        (doc_id, lang, doc_id == 1)
        for doc_id, _, lang, _ in clean_rows + corrupted_rows
    ]
    assert sorted((row.doc_id, row.lang, row.kept) for row in predictions) == sorted(
        expected
    )


def test_empty_input_and_empty_trusted_corpus(spark):
    empty_df = make_corpus(spark, [])
    single_doc_df = make_corpus(spark, [(1, "Some text.")])
    assert quality_classifier.classify(empty_df, single_doc_df).isEmpty()
    predictions_df = quality_classifier.classify(single_doc_df, empty_df)
    assert row_counts(predictions_df, "perplexity", "threshold", "kept") == {
        (None, None, True): 1
    }
