import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketmill.llm import line_dedup
from marketmill.llm.line_dedup import LineDedupConfig
from tests.llm import corpora
from tests.llm.corpora import row_counts, make_corpus, edge_case_rows, generate_text


def reference_dedup(rows, config):
    def normalize(line):
        return corpora.ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    def should_keep(line, doc_id):
        doc_ids = doc_ids_by_line[normalize(line)]
        is_duplicate = (
            len(normalize(line)) >= config.min_chars and len(doc_ids) >= config.min_docs
        )
        return not is_duplicate or doc_id == (max if config.keep_in_largest else min)(
            doc_ids - {None}
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    common_lines = [
        generate_text("shared", 60),
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        "short",
        "x" * 40,
    ]
    common_lines += [f"\t{line.upper()} \r" for line in common_lines]
    rare_lines = [generate_text(seed, 12) for seed in range(60)]
    sizes = [1, 2, 5, 63, 64, 65, 200] * 5
    doc_lines = [
        rng.choices(common_lines, k=size) + rng.choices(rare_lines, k=8)
        for size in sizes
    ]
    return edge_case_rows() + [
        (doc_id, "\n".join(lines)) for doc_id, lines in enumerate(doc_lines)
    ]


@pytest.mark.parametrize(
    "rule, batch_rows",
    [
        (LineDedupConfig(), 10_000),
        (LineDedupConfig(), 3),
        (LineDedupConfig(1, 2, keep_in_largest=False), 50),
    ],
)
def test_dedup_lines_matches_reference(spark, settings, rows, rule, batch_rows):
    with settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        deduped_df = line_dedup.dedup_lines(make_corpus(spark, rows), rule).checkpoint()
    expected = Counter(reference_dedup(rows, rule))
    assert row_counts(deduped_df, "doc_id", "text", "n_lines", "n_dropped") == expected
    corpora.assert_carries_other_columns(deduped_df)


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    docs_df = make_corpus(spark, [(1, "\n" * 1000 + "same"), (2, "same"), (3, "other")])
    (row,) = line_dedup.build_keep_bitmaps(docs_df, LineDedupConfig(1, 2)).collect()
    assert row.keep_bitmap == {1000 // 64: ~(1 << 1000 % 64)}


def test_drop_shared_lines_updates_character_counts(spark):
    docs_df = make_corpus(spark, [(1, "same\né"), (2, "same"), (3, None)]).withColumn(
        "n_chars", F.lit(9)
    )
    deduped_df = line_dedup.drop_shared_lines(docs_df, LineDedupConfig(1, 2))
    assert deduped_df.columns == docs_df.columns
    assert set(row_counts(deduped_df, "text", "n_chars")) == {
        ("é", 1),
        ("same", 4),
        (None, None),
    }


def test_empty_input(spark):
    assert line_dedup.dedup_lines(make_corpus(spark, [])).isEmpty()
