"""Per-language interpolated modified Kneser-Ney word models (Chen and Goodman, 1998).

A model is an n-gram table, built by aggregation and applied shard by shard, so it never has to fit
on one machine. Texts stay batched in pages, and each page looks up each of its distinct n-grams
once, which also prevents the most frequent n-grams from becoming hot keys.

N-grams take several times the space of their source text, so training and scoring run in a few
passes, each of which deletes its temporary files before the next starts. The number of passes does
not affect the results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.checkpoints import (
    write_bucketed_table,
    new_scratch_path,
    eager_shuffle_cleanup,
    temporary_dir,
)
from marketmill.llm import ngram_pages
from marketmill.llm.rows import stored, materialize_temporarily
from marketmill.llm.text import null_to_empty
from marketmill.operators.rows import union_all

_MAX_TRAINING_WAVES = 10
_MAX_SCORING_WAVES = 8
# Below these sizes, the job overhead of an extra pass (wave) outweighs the space it saves.
_SYMBOLS_PER_WAVE = 2**21
_TEXT_BYTES_PER_WAVE = 2**25
_TEXT_BYTES_PER_TASK = 2**24
_SYMBOLS_PER_TASK = 2**22


@dataclass(frozen=True)
class LanguageModel:
    """A sharded n-gram model with interpolated Kneser-Ney smoothing.

    p(word | context) =
        (discounted count + context discounts * p(word | shorter context)) / context total

    `entries` holds keys and their `ngram_pages.VALUE_FIELDS`, with one block for each of `shards`
    key ranges. Unigrams back off to a uniform distribution over the known symbols plus one unknown
    symbol. Only out-of-vocabulary words are mapped to their word shape: the unknown probability
    mass is divided among shapes by the number of known words with each shape.
    """

    entries: DataFrame
    shards: int
    order: int

    def perplexity(self, texts: DataFrame) -> DataFrame:
        """Score texts like `probabilities`, but aggregate each into `n_symbols` and `perplexity`.

        The end-of-text marker counts as a symbol, so empty and null texts also have a perplexity.
        Perplexity is null only for languages the model was not trained on.
        """
        n_symbols = F.size("log_probabilities").cast("long").alias("n_symbols")
        log_probability = F.aggregate(
            "log_probabilities", F.lit(0.0), lambda acc, x: acc + x
        )
        perplexity = F.exp(-log_probability / n_symbols).alias("perplexity")
        return self._score(texts, "key", "lang", n_symbols, "n_repeats", perplexity)

    def probabilities(self, texts: DataFrame) -> DataFrame:
        """Return the `log_probabilities` of each text's words and end-of-text marker.

        `texts` must have `key`, `lang` and `text` columns. The output also includes `key`, `lang`
        (with null replaced by "") and `n_repeats`, the number of words equal to the previous word.
        `texts` is read once per pass, so it should be materialized.
        """
        return self._score(texts, "lang", "n_repeats", "log_probabilities", "key")

    def _score(self, texts: DataFrame, *columns: Column | str) -> DataFrame:
        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_passes = min(1 + n_bytes // _TEXT_BYTES_PER_WAVE, _MAX_SCORING_WAVES)
        n_cores = texts.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(n_bytes // n_passes // _TEXT_BYTES_PER_TASK, 2 * n_cores)

        def score_pass(pass_id: int) -> DataFrame:
            batch = texts.filter(
                F.pmod(F.hash("text"), F.lit(n_passes)) == pass_id
            ).coalesce(n_tasks)
            pages_with_ids = _pages(batch).withColumn(
                "page", F.monotonically_increasing_id()
            )
            with materialize_temporarily(pages_with_ids, "pages") as pages:
                scores = ngram_pages.score_pages(
                    pages, self.entries, self.shards, self.order
                )
                return stored(scores.select(*columns), "scores")

        with eager_shuffle_cleanup(texts.sparkSession):
            return union_all([score_pass(pass_id) for pass_id in range(n_passes)])


def train(docs: DataFrame, order: int = 3, folder: str | None = None) -> LanguageModel:
    """Train one model per `lang` on all words in `text` and write it to a new folder."""
    if order < 1:
        raise ValueError(f"Cannot train a model of order {order}")
    spark = docs.sparkSession
    packed = _pages(docs.select(F.lit(0).alias("key"), "lang", "text"))
    with eager_shuffle_cleanup(spark), temporary_dir(
        spark, "ngram-waves"
    ) as staging_dir:
        with materialize_temporarily(packed, "pages") as pages:
            n_symbols = pages.agg(F.sum("n_symbols")).first()[0] or 0
            n_passes = min(1 + n_symbols // _SYMBOLS_PER_WAVE, _MAX_TRAINING_WAVES)
            shards = ngram_pages.required_shard_count(order * n_symbols)
            # Coalesce because every pass reads all pages and each Python task has fixed overhead.
            n_cores = spark.sparkContext.defaultParallelism
            pages = pages.coalesce(max(n_symbols // _SYMBOLS_PER_TASK, 2 * n_cores))
            build_entries = partial(
                ngram_pages.build_model_entries,
                pages,
                order,
                order * n_symbols,
                waves=n_passes,
            )
            staged = write_bucketed_table(
                map(build_entries, range(n_passes)), staging_dir, "shard", shards
            )
        merged = ngram_pages.merge_entries(staged, shards)
        entries = write_bucketed_table(
            [merged], folder or new_scratch_path(spark, "ngrams"), "shard", shards
        )
    return LanguageModel(entries, shards, order)


def _pages(texts: DataFrame) -> DataFrame:
    return ngram_pages.build_pages(
        texts.select("key", null_to_empty("lang").alias("lang"), "text")
    )
