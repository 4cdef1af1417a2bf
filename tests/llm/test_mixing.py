import math
import random
from collections import Counter
from itertools import cycle, groupby

import pytest
from pyspark.sql import functions as F

from marketmill.llm import hypergeometric, mixing
from tests.llm.corpora import (
    assert_carries_other_columns,
    row_counts,
    make_corpus,
    edge_case_rows,
    generate_text,
    split_words,
)

RECIPE = mixing.MixConfig((3, 1, 2), budget=1.5, block_words=50, shard_words=9000)


def reference_targets(source_sizes):
    weights = dict(
        zip(sorted(source_sizes, key=lambda s: (s is None, s or "")), cycle((3, 1, 2)))
    )
    targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    sources = rng.choices(
        ["a", "B", "é", "src10", "src2", None], [30, 1, 20, 9, 25, 25], k=900
    )
    regular_rows = [
        (i, generate_text(i, rng.randint(1, 99)), "en", source)
        for i, source in enumerate(sources)
    ]
    return (
        regular_rows
        + [(*row, "en", "odd") for row in edge_case_rows()]
        + [(None, None, None, "void")] * 2
    )


@pytest.fixture(scope="module")
def plan(spark, rows):
    return mixing.plan_mix(make_corpus(spark, rows), RECIPE).collect()


def test_plan_meets_source_targets_with_whole_documents(rows, plan):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    for row in plan:
        sampled_sizes[row.source] += 0 if row.shard is None else row.size
    assert {row.source: row.source_size for row in plan} == source_sizes
    assert {row.source: row.target for row in plan} == pytest.approx(
        reference_targets(source_sizes)
    )
    for source, target in reference_targets(source_sizes).items():
        max_doc_size = max(row.size for row in plan if row.source == source)
        assert abs(sampled_sizes[source] - target) <= (max_doc_size + 1) / 2
    doc_counts = Counter(row.place for row in plan)
    assert len(doc_counts) == len(rows) and max(doc_counts.values()) == 2


def test_mix_matches_plan_regardless_of_partitioning(spark, rows, plan):
    mixed_df = mixing.mix(
        make_corpus(spark, rows[::-1], 7), RECIPE, "shard"
    ).checkpoint()
    expected = Counter((row.doc_id, row.shard) for row in plan if row.shard is not None)
    assert row_counts(mixed_df, "doc_id", "shard") == expected
    assert set(row_counts(mixed_df, "doc_id", "text", "lang", "source")) <= set(rows)
    assert_carries_other_columns(mixed_df)
    shard_sources = [
        [row.source for row in shard_rows]
        for _, shard_rows in groupby(mixed_df.collect(), lambda r: r.shard)
    ]
    assert len(shard_sources) == len({shard for _, shard in expected}) > 8
    assert all(
        len(list(groupby(sources))) > len(sources) / 2 for sources in shard_sources
    )


def test_named_weights_with_budget_capped_by_max_passes(spark):
    rows = [(i, "two words", "en", ["a", None, "unlisted"][i % 3]) for i in range(30)]
    mixed_df = mixing.mix(
        make_corpus(spark, rows), mixing.MixConfig({"a": 1, None: 5}, 9, max_passes=3)
    )
    assert row_counts(mixed_df, "source") == {("a",): 30, (None,): 30}


@pytest.mark.parametrize("shards", [1, 7, 1500])
def test_blocks_are_assigned_once_and_shards_are_balanced(spark, shards):
    quotas = [(1, 900), (2, 1), (3, 0), (4, 400)]
    quotas_df = spark.createDataFrame(quotas, "source_no int, blocks long")
    assignments = hypergeometric.assign_blocks_to_shards(
        quotas_df, shards, seed=1
    ).collect()
    expected_blocks = [
        (source, block) for source, n_blocks in quotas for block in range(n_blocks)
    ]
    assert sorted((row.source_no, row.block) for row in assignments) == expected_blocks
    shard_sizes = Counter(row.shard for row in assignments)
    assert {shard_sizes[shard] for shard in range(shards)} <= {
        1301 // shards,
        1301 // shards + 1,
    }


@pytest.mark.parametrize(
    "population, marked, draws", [(20, 7, 9), (50, 48, 25), (4000, 1300, 2000)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    param_columns = (F.lit(value).cast("long") for value in (population, marked, draws))
    observed_counts = row_counts(
        spark.range(20_000),
        hypergeometric.sample_hypergeometric(*param_columns, F.col("id")),
    )
    cdf_error = 0
    for k in range(min(marked, draws) + 1):
        n_combinations = math.comb(marked, k) * math.comb(
            population - marked, draws - k
        )
        cdf_error += observed_counts[(k,)] / 20_000 - n_combinations / math.comb(
            population, draws
        )
        assert abs(cdf_error) < 0.015


def test_empty_input(spark):
    assert mixing.mix(make_corpus(spark, []), RECIPE).isEmpty()
