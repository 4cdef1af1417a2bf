"""Five-stage pipeline that turns raw documents into packed token sequences for training.

Each stage takes the session, the previous stage's output, and the corpus directory, and its result
is checkpointed. All stages but the last preserve their input columns. Handling of null, empty and
duplicate rows is left to the underlying operator; every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.llm import line_dedup, mixing, quality_classifier, queries, simhash
from marketmill.llm.rows import stored


def filter_by_perplexity(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no words or with high perplexity relative to the trusted documents."""
    return quality_classifier.drop_rejected(
        docs, queries.read_trusted_documents(spark, sf_dir)
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute `n_chars`. No documents are dropped."""
    return line_dedup.drop_shared_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash group and deduplicate identical rows."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, using each document with words at most twice."""
    return mixing.mix(docs, queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids` and positions; a document sampled twice is packed twice."""
    return queries.pack_tokens(docs)


STAGES = [
    ("quality_classifier", filter_by_perplexity),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each result to the checkpoint directory."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
