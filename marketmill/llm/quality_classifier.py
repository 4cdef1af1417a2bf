"""Filter out documents with high perplexity under a language model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.checkpoints import temporary_dir
from marketmill.llm import language_model, text
from marketmill.llm.rows import (
    ROW_KEY,
    row_key,
    stored,
    materialize_temporarily,
    wrap_row,
)
from marketmill.operators.joins import build_key_set, join_aggregate
from marketmill.operators.rows import union_all

_HOLDOUT_MODULUS = 4
_REVERSED_ALPHABET = ascii_lowercase[::-1] + ascii_uppercase[::-1]


@dataclass(frozen=True)
class ThresholdConfig:
    """Per-language threshold settings: `margin` times a `quantile` of held-out trusted perplexities.

    Using a quantile of the corpus itself would reject a fixed fraction regardless of quality.
    Languages with fewer than `min_documents` held-out texts fall back to a pooled model trained on
    all languages.
    """

    quantile: float = 0.95
    margin: float = 1.75
    min_documents: int = 5


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose id is labelled with `quality` 1."""
    return docs.join(
        build_key_set(labels.filter(F.col("quality") == 1), "doc_id"),
        "doc_id",
        "left_semi",
    )


def classify(
    docs: DataFrame, trusted: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return `row_key`, `doc_id`, `lang`, `perplexity`, `threshold` and `kept` for each document.

    The `trusted` texts are split 75/25 into a training set and a held-out set used to compute the
    thresholds. Identical texts go to the same split. Both inputs require `lang`; null is treated
    as the language "".

    Languages with too few or no trusted texts fall back to a pooled model. Thresholds are therefore
    null (rejecting nothing) only if `trusted` has fewer than two distinct texts containing words.

    The threshold is inclusive. A document is always rejected if its text is null, has no words, or
    consists mostly of words that repeat the previous word. Ids do not affect scoring, duplicate rows
    get identical results, and empty input returns no rows. Long texts are not truncated, and other
    columns only contribute to the row key.
    """
    lang = text.null_to_empty("lang").alias("lang")
    texts = docs.select(row_key(docs), lang, "text")
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_HOLDOUT_MODULUS)) == 0
    trusted = trusted.filter(F.col("text").rlike(text.WORD_PATTERN)).select(
        lang, "text", is_held_out.alias("is_held_out")
    )
    n_held_out = F.count_if("is_held_out")
    has_enough_data = n_held_out.between(max(config.min_documents, 1), F.count("*") - 1)
    langs = trusted.groupBy("lang").agg(has_enough_data.alias("is_measured"))
    eligible_langs = build_key_set(
        stored(langs.filter("is_measured"), "languages"), "lang"
    )

    scored = _score_by_language(
        texts.join(eligible_langs, "lang", "semi"),
        trusted.join(eligible_langs, "lang", "semi"),
        config,
    )
    fallback_texts = texts.join(eligible_langs, "lang", "anti")
    if not fallback_texts.isEmpty():
        scored = scored.unionByName(
            _score_with_pooled_model(fallback_texts, trusted, config)
        )

    n_words = F.col("n_symbols") - 1
    is_within_threshold = F.coalesce(
        F.col("perplexity") <= F.col("threshold"), F.lit(True)
    )
    # Perplexity misses this case: a word-level model scores a repeated common word as well as prose.
    is_repetitive = 2 * F.col("n_repeats") > n_words
    return scored.select(
        ROW_KEY,
        F.col(ROW_KEY)["id"].alias("doc_id"),
        "lang",
        "perplexity",
        "threshold",
        ((n_words > 0) & is_within_threshold & ~is_repetitive).alias("kept"),
    )


def drop_rejected(
    docs: DataFrame, trusted: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Drop the rows of `docs` that `classify` rejects."""
    rejected_keys = classify(docs, trusted, config).filter("not kept").select(ROW_KEY)
    return (
        docs.select(row_key(docs), wrap_row(docs))
        .join(rejected_keys, ROW_KEY, "anti")
        .select("row.*")
    )


def _score_by_language(
    texts: DataFrame, trusted: DataFrame, config: ThresholdConfig
) -> DataFrame:
    """Score each text with its language's model and add that language's `threshold`."""
    training = trusted.filter("not is_held_out")
    held_out = trusted.filter("is_held_out")
    scores = _train_and_score(training, texts, held_out, F.col("lang"))
    return join_aggregate(
        scores.filter(F.col(ROW_KEY).isNotNull()),
        _compute_thresholds(scores, config),
        "lang",
    )


def _score_with_pooled_model(
    texts: DataFrame, trusted: DataFrame, config: ThresholdConfig
) -> DataFrame:
    """Score each text with one model trained on all languages and add a per-language `threshold`.

    Good text in a rare language has high perplexity under a pooled model, so the pooled threshold
    could reject the entire language. The language's own threshold is used instead when it is
    higher. If it has no held-out texts, that threshold is estimated from all held-out texts with
    their letters substituted, which simulates good text with out-of-vocabulary words.
    """
    text_hash = F.xxhash64("text")
    min_hash, max_hash = trusted.agg(F.min(text_hash), F.max(text_hash)).first()
    # Keep both splits non-empty, even with only two distinct texts.
    is_held_out = (F.col("is_held_out") | (text_hash == min_hash)) & (
        text_hash != max_hash
    )
    training = trusted.filter(~is_held_out)
    held_out = trusted.filter(is_held_out)
    oov_texts = held_out.select(
        F.translate("text", ascii_letters, _REVERSED_ALPHABET).alias("text")
    )
    scores = _train_and_score(
        training, texts, union_all([held_out, oov_texts]), F.lit("")
    )

    global_thresholds = dict(
        _compute_thresholds(scores, config, by=F.col("lang").isNull()).collect()
    )
    pooled_threshold, oov_threshold = (
        F.lit(global_thresholds.get(is_oov)) for is_oov in (False, True)
    )
    scored = join_aggregate(
        scores.filter(F.col(ROW_KEY).isNotNull()),
        _compute_thresholds(scores, config),
        "lang",
    )
    return scored.withColumn(
        "threshold",
        F.greatest(pooled_threshold, F.coalesce("threshold", oov_threshold)),
    )


def _train_and_score(
    training: DataFrame, texts: DataFrame, held_out: DataFrame, model_lang: Column
) -> DataFrame:
    """Train a model and score `texts` and `held_out`, using `model_lang` as the language throughout.

    Held-out texts have a null row key in the result.
    """
    with temporary_dir(texts.sparkSession, "ngrams") as model_dir:
        model = language_model.train(
            training.withColumn("lang", model_lang), folder=model_dir
        )
        with materialize_temporarily(held_out, "held-out") as materialized_held_out:
            scoring_input = union_all([texts, materialized_held_out]).select(
                F.struct(ROW_KEY, "lang").alias("key"), model_lang.alias("lang"), "text"
            )
            scores = model.perplexity(scoring_input).select(
                "key.*", "n_symbols", "n_repeats", "perplexity"
            )
            return stored(scores, "perplexities")


def _compute_thresholds(
    scores: DataFrame, config: ThresholdConfig, by: Column | str = "lang"
) -> DataFrame:
    # Round the log perplexity to limit cardinality, which bounds the exact percentile's memory use.
    quantile = F.exp(F.percentile(F.round(F.log("perplexity"), 3), config.quantile))
    held_out = scores.filter(F.col(ROW_KEY).isNull())
    return held_out.groupBy(by).agg((config.margin * quantile).alias("threshold"))
