"""Mix corpus sources according to target weights, making each shard a representative sample.

Each source's documents are shuffled with a fixed seed, repeated for as many epochs as its target
requires, and grouped into blocks. Recursive hypergeometric sampling assigns the blocks to shards,
and each shard is shuffled independently. Documents are never split.

The number of sources is assumed to be small: tables with one row per source are processed in a
single task. An individual source can be of any size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.llm import text
from marketmill.llm.hypergeometric import assign_blocks_to_shards
from marketmill.llm.rows import ROW_KEY, join_source_rows, row_key, stored, unwrap_row
from marketmill.operators.joins import null_safe_join, join_aggregate

_DOCUMENTS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for corpus mixing. All sizes are in words.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence that
    is cycled over the sources in code point order, nulls last. The total target size is `budget`
    times the corpus size. Each source is capped at `max_passes` times its own size, and any
    shortfall is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_passes: int = 2
    block_words: int = 2**11
    shard_words: int = 2**20
    seed: int = 42

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0:
            raise ValueError(
                "A recipe needs weights, and neither they nor the budget may be < 0"
            )
        if min(self.max_passes, self.block_words, self.shard_words) < 1:
            raise ValueError("Passes, block size and shard size must be at least 1")


def mix(
    docs: DataFrame, config: MixConfig, shard_column: str | None = None
) -> DataFrame:
    """Return the mixed corpus, with one row of `docs` per sample selected by `plan_mix`.

    Each shard is in a single partition, in shuffled order. `shard_column`, if set, holds its ID.
    """
    samples = plan_mix(docs, config).filter(F.col("shard").isNotNull())
    shuffled = (
        join_source_rows(docs, samples.select(ROW_KEY, "epoch", "shard"))
        .repartition("shard")
        .sortWithinPartitions("shard", F.xxhash64(F.lit(config.seed), "epoch", ROW_KEY))
    )
    return unwrap_row(shuffled, {shard_column: F.col("shard")} if shard_column else {})


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the sampling plan, with one row for each time a document is sampled.

    Unsampled documents get one row with null `epoch` and `shard`. The other columns are `row_key`,
    `doc_id`, `size`, `source`, `source_size`, the source's `target`, and `place`, which
    distinguishes duplicate input rows. Each source's sampled size is within half a document of its
    target. The plan is deterministic for the given rows and config.

    A null source is treated as a separate source. Null texts and texts without words are never
    sampled. IDs may be null or duplicated, every row is counted, and empty input yields empty
    output. Long texts are never truncated. Other columns are only used to distinguish rows, and the
    row key breaks ties.
    """
    size = text.count_matches("text", text.WORD_PATTERN).alias("size")
    doc_sizes = stored(docs.select(row_key(docs), "source", size), "mix-sizes")
    sources = stored(_compute_source_targets(doc_sizes, config), "mix-sources")
    ordered_docs = stored(
        _with_shuffled_offsets(
            null_safe_join(doc_sizes, sources, "source"), config.seed
        ),
        "mix-order",
    )
    samples = stored(_sample_documents(ordered_docs, config.block_words), "mix-draws")

    selected = samples.filter(F.col("epoch").isNotNull())
    block_counts = selected.groupBy("source_no").agg(
        (F.max("block") + 1).alias("blocks")
    )
    total_words = sources.agg(F.sum("quota")).first()[0] or 0
    block_shards = assign_blocks_to_shards(
        block_counts, max(1, -(-total_words // config.shard_words)), config.seed
    )
    # Force a sort-merge join: block numbers compress so well that Spark would broadcast too many.
    return (
        selected.join(block_shards.hint("merge"), ["source_no", "block"])
        .unionByName(samples.filter(F.col("epoch").isNull()), allowMissingColumns=True)
        .withColumn("doc_id", F.col(ROW_KEY)["id"])
        .drop("source_no", "block")
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget across sources by weighted water-filling, up to each source's cap.

    Uncapped sources all get the same number of words per unit of weight. Assuming that the k lowest
    caps are reached gives a lower bound on that rate for any k, so the rate is the largest bound.
    """
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn(
            "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
        )
        .withColumn("weight", _source_weight(config.weights))
    )
    weight = F.col("weight")
    cap = config.max_passes * F.col("source_size")
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source_no")
    capped_words = F.sum(cap).over(cap_window) - cap
    uncapped_weight = F.sum(weight).over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    budget = float(config.budget) * F.sum("source_size").over(global_window)
    words_per_weight = F.coalesce(F.max("guess").over(global_window), F.lit(0.0))
    return (
        sources.withColumn(
            "guess", F.try_divide(budget - capped_words, uncapped_weight)
        )
        .withColumn("target", F.least(cap.cast("double"), words_per_weight * weight))
        .withColumn("quota", F.round("target").cast("long"))
        .drop("guess", "weight")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            (F.col("source_no") - 1) % len(weights)
        ]
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def _with_shuffled_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add `start`, each document's word offset in the shuffled order of its source.

    Rows are range-bucketed by random key to spread a large source's prefix sum across many tasks.
    """
    parallelism = doc_sizes.sparkSession.sparkContext.defaultParallelism
    n_buckets = F.greatest(
        F.ceil(F.col("n_docs") / _DOCUMENTS_PER_BUCKET), F.lit(32 * parallelism)
    )
    bucketed = doc_sizes.withColumn(
        "luck", F.xxhash64(F.lit(seed), ROW_KEY)
    ).withColumn("stretch", F.floor(F.col("luck") / float(2**64) * n_buckets))
    size = F.col("size")
    bucket_offset = (
        F.sum(size).over(Window.partitionBy("source_no").orderBy("stretch")) - size
    )
    offsets = (
        bucketed.groupBy("source_no", "stretch")
        .agg(F.sum(size).alias("size"))
        .select("source_no", "stretch", bucket_offset.alias("offset"))
    )
    bucket_window = (
        Window.partitionBy("source_no", "stretch")
        .orderBy("luck", ROW_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(offsets, ["source_no", "stretch"])
        .withColumns(
            {
                "start": F.col("offset") + F.sum(size).over(bucket_window) - size,
                "place": F.struct(
                    "source_no",
                    "stretch",
                    F.row_number().over(bucket_window).alias("no"),
                ),
            }
        )
        .drop("luck", "stretch", "offset", "n_docs")
    )


def _sample_documents(ordered_docs: DataFrame, block_words: int) -> DataFrame:
    """Sample full epochs, then documents in order while they fit, then the best fit for the gap."""
    start = F.col("start")
    size = F.col("size")
    source_size = F.col("source_size")
    epoch_size = F.greatest(source_size, F.lit(1))
    full_epochs = F.call_function("div", F.col("quota"), epoch_size)
    remainder = F.col("quota") % epoch_size
    candidates = ordered_docs.filter((start + size > remainder) & (size > 0))
    gaps = candidates.filter(start <= remainder).select(
        "source_no", start.alias("filled"), (remainder - start).alias("gap")
    )
    fit_error = F.abs(size - F.col("gap"))
    best_fits = (
        join_aggregate(candidates, gaps, "source_no")
        .filter(fit_error < F.col("gap"))
        .groupBy("source_no", "filled")
        .agg(F.min(F.struct(fit_error, start))["start"].alias("closer"))
    )
    partial_epoch_offset = F.when(start + size <= remainder, start).when(
        start == F.col("closer"), F.col("filled")
    )
    n_copies = F.when(
        size > 0, full_epochs + partial_epoch_offset.isNotNull().cast("long")
    ).otherwise(0)
    epoch = F.col("epoch")
    position = epoch * source_size + F.when(epoch < full_epochs, start).otherwise(
        partial_epoch_offset
    )
    return (
        join_aggregate(ordered_docs, best_fits, "source_no")
        .withColumn("epoch", F.explode_outer(text.index_range(n_copies.cast("int"))))
        .withColumn("block", F.call_function("div", position, F.lit(block_words)))
        .drop("start", "quota", "filled", "closer")
    )
