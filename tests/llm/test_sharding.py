import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from marketmill.llm import sharding
from tests.llm.corpora import (
    assert_carries_other_columns,
    row_counts,
    make_corpus,
    edge_case_rows,
    generate_text,
)


def optimal_capacity(sizes, shards):
    """Compute the minimum shard capacity by dynamic programming over the last split point."""
    prefix_sums = best = list(accumulate(sizes, initial=0))
    for _ in range(shards - 1):
        best = [
            min(max(best[split], total - prefix_sums[split]) for split in range(n + 1))
            for n, total in enumerate(prefix_sums)
        ]
    return best[-1]


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize(
    "shards, groups, hot_rows",
    [(8, 150, 0), (40, 150, 0), (5, 100, 90), (1, 9, 0), (8, 3, 0)],
)
def test_assign_shards_minimizes_max_shard_size(
    spark, monkeypatch, shards, groups, hot_rows
):
    monkeypatch.setattr(sharding, "PAGE_BYTES", 256)
    monkeypatch.setattr(sharding, "_REMEMBERED_EDGES", 100)
    rng = random.Random(shards)
    group_ids = [
        *range(groups),
        *rng.choices(range(groups), k=groups // 2),
        *[40] * hot_rows,
    ]
    rows = [
        (number, group, rng.choice([1, 7, 300, 900]))
        for number, group in enumerate(group_ids)
    ]
    df = spark.createDataFrame(rows, "number long, group int, bytes long")
    by_shard = group_by_shard(
        sharding.assign_shards(df, shards, "bytes", "group", "number").collect()
    )

    row_order = [
        (row.group, row.number) for shard in by_shard.values() for row in shard
    ]
    assert row_order == sorted((group, number) for number, group, _ in rows)
    assert (
        sum(len({row.group for row in shard}) for shard in by_shard.values()) == groups
    )
    assert list(by_shard) == list(range(min(shards, groups)))
    sizes = [
        sum(size for _, group_id, size in rows if group_id == group)
        for group in range(groups)
    ]
    max_shard_size = max(sum(row.bytes for row in shard) for shard in by_shard.values())
    assert max_shard_size == optimal_capacity(sizes, shards)


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    rows = edge_case_rows() + [(i, generate_text(i % 20, 4000)) for i in range(30)]
    sharding.write_shards(make_corpus(spark, rows), 3, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert row_counts(written, "doc_id", "text") == Counter(rows)
    assert list(group_by_shard(written.collect())) == [0, 1, 2]
    assert len(row_counts(written, "text", "shard")) == len(row_counts(written, "text"))
    assert_carries_other_columns(written)


def test_empty_input(spark):
    assert sharding.shard_documents(make_corpus(spark, []), 8).isEmpty()
