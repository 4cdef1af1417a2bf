"""Randomly distribute exact block quotas across shards using a tree of hypergeometric draws.

The result has the same distribution as shuffling all blocks and splitting them into equal shards,
but is computed from counts alone. Each node holds a run of consecutive block numbers per source.
It samples how many blocks of each run go to its left child, which takes them from the run's start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm.text import let, total

_RUNS_TYPE = "array<struct<source_no: int, first: long, count: long>>"
_LEVELS_PER_STAGE = 10
# Outcomes more than this many standard deviations from the mean are negligible in double precision.
_TAIL_CUTOFF = 10


def assign_blocks_to_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Expand the `blocks` quota of each `source_no` to one row per `block`, with its `shard`.

    Every block is assigned to exactly one shard, and shard sizes differ by at most one block.
    """
    runs = F.sort_array(F.collect_list(F.struct("source_no", F.lit(0), "blocks"))).cast(
        _RUNS_TYPE
    )
    nodes = quotas.agg(
        F.lit(0).alias("shard"), F.lit(shards).alias("width"), runs.alias("runs")
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(_split_node(seed))).filter(F.col("width") > 0)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    blocks = F.sequence("first", F.col("first") + F.col("count") - 1)
    return (
        nodes.select("shard", F.inline("runs"))
        .filter(F.col("count") > 0)
        .select("source_no", F.explode(blocks).alias("block"), "shard")
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of `successes` among `draws` from `population`, seeded by `key`.

    Uses single-pass weighted reservoir sampling. Each outcome's weight is derived from the previous
    one, and the outcome replaces the current choice with probability weight / cumulative weight.
    """
    failures = population - successes
    mean = draws * (successes / F.greatest(population, F.lit(1)))
    margin = _TAIL_CUTOFF * (
        F.sqrt(F.least(successes, failures, draws, population - draws)) / 2 + 1
    )
    lower = F.greatest(F.lit(0), draws - failures, F.floor(mean - margin))
    upper = F.least(successes, draws, F.ceil(mean + margin))

    def make_state(choice: Column, weight: Column, weight_sum: Column) -> Column:
        return F.struct(
            choice.alias("choice"), weight.alias("weight"), weight_sum.alias("weights")
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        weight_sum = acc["weights"] + acc["weight"]
        is_chosen = _hash_to_uniform(key, outcome) * weight_sum <= acc["weight"]
        ratio = ((successes - outcome) / (outcome + 1)) * (
            (draws - outcome) / (failures - draws + outcome + 1)
        )
        choice = F.when(is_chosen, outcome).otherwise(acc["choice"])
        return make_state(choice, acc["weight"] * ratio, weight_sum)

    initial = make_state(lower, F.lit(1.0), F.lit(0.0))
    return F.aggregate(
        F.sequence(lower, upper), initial, update_state, lambda acc: acc["choice"]
    )


def _hash_to_uniform(*keys: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def _sample_multivariate(runs: Column, draws: Column, key: Column) -> Column:
    """Split `draws` across runs, sampling each run's count conditional on the preceding runs."""

    def make_state(population: Column, remaining: Column, counts: Column) -> Column:
        return F.struct(
            population.alias("population"),
            remaining.alias("draws"),
            counts.alias("taken"),
        )

    def sample_run(acc: Column, run: Column) -> Column:
        population = acc["population"]
        remaining = acc["draws"]
        return let(
            sample_hypergeometric(
                population, run["count"], remaining, F.xxhash64(key, run["source_no"])
            ),
            lambda count: make_state(
                population - run["count"],
                remaining - count,
                F.concat(acc["taken"], F.array(count)),
            ),
        )

    initial = make_state(_block_count(runs), draws, F.array().cast("array<long>"))
    return F.aggregate(runs, initial, sample_run, lambda acc: acc["taken"])


def _block_count(runs: Column) -> Column:
    return total(runs, lambda run: run["count"])


def _split_node(seed: int) -> Column:
    """Split a node into two children. A single-shard node yields itself and a zero-width node."""
    shard = F.col("shard")
    width = F.col("width")
    runs = F.col("runs")
    half = F.shiftright(width, 1)

    def make_node(first_shard: Column, shards: Column, node_runs: Column) -> Column:
        non_empty = F.filter(node_runs.cast(_RUNS_TYPE), lambda run: run["count"] > 0)
        return F.struct(
            first_shard.alias("shard"), shards.alias("width"), non_empty.alias("runs")
        )

    def make_children(counts: Column) -> Column:
        left = F.zip_with(
            runs, counts, lambda run, n: F.struct(run["source_no"], run["first"], n)
        )
        right = F.zip_with(
            runs,
            counts,
            lambda run, n: F.struct(
                run["source_no"], run["first"] + n, run["count"] - n
            ),
        )
        return F.array(
            make_node(shard, half, left), make_node(shard + half, width - half, right)
        )

    draws = F.call_function("div", _block_count(runs) * half, width)
    return let(
        _sample_multivariate(runs, draws, F.xxhash64(F.lit(seed), shard, width)),
        make_children,
    )
