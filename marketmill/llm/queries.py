"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

For operators that rewrite text, the query returns a digest of each result instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.llm import (
    embedding_dedup,
    line_dedup,
    mixing,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    text,
    tokens,
)
from marketmill.sources.files import child_path

SHARDS = 8
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
PII_SECRET_CONF = "spark.marketmill.pii.secret"
# This secret is public, so its surrogates are open to dictionary attacks. Set your own via PII_SECRET_CONF.
EXAMPLE_PII_SECRET = "example"
MIX_CONFIG = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_passes=2)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `embeddings` or `labels` table from a corpus directory."""
    return spark.read.parquet(child_path(data_dir, f"{table}.parquet"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    checksum = F.crc32(text.null_to_empty("text").cast("binary")).alias("text_crc32")
    return sharding.shard_documents(
        read(spark, data_dir, "documents"), SHARDS, checksum
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its position in a packed training sequence."""
    return build_sequence_layout(read(spark, data_dir, "documents"))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs` into sequences, with a checksum of each chunk's token ids.

    `tokenizer_dir` defaults to $TOKENIZER_DIR.
    """
    return packing.pack(
        _tokenize_with_checksums(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def pack_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Like `build_sequence_layout`, but keep the `ids` needed by `packing.assemble_sequences`."""
    return packing.pack(_tokenize_with_checksums(docs, tokenizer_dir), SEQUENCE_TOKENS)


def _tokenize_with_checksums(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokens.tokenize_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, removed line counts per rule, and `kept` flag."""
    return quality_rules.clean_lines(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_chars",
        *(f"n_{rule}_lines" for rule in quality_rules.RULES),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and assigned shards in the source mix."""
    plan = mixing.plan_mix(read(spark, data_dir, "documents"), MIX_CONFIG)
    return (
        plan.groupBy("place", "doc_id", "size", "source_size", "target", "source")
        .agg(F.sort_array(F.collect_list("shard")).alias("shards"))
        .withColumn("taken", F.col("size") * F.size("shards"))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "shards")
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and summarize each result."""
    return line_dedup.dedup_lines(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text.null_to_empty("text"), 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9 and its near-duplicate cluster."""
    return embedding_dedup.find_near_duplicates(
        read(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document and summarize each result."""
    normalized_text = F.array_join(text.split_words("text"), " ")
    return substring_dedup.remove_duplicate_substrings(
        read(spark, data_dir, "documents"), window=13
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and cluster, matching at Hamming distance <= 4."""
    docs = read(spark, data_dir, "documents")
    return simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag, using a model trained on trusted documents."""
    docs = read(spark, data_dir, "documents")
    return quality_classifier.classify(
        docs, read_trusted_documents(spark, data_dir)
    ).select("doc_id", "lang", "perplexity", "threshold", "kept")


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents in `data_dir` that are labelled as high quality."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    return quality_classifier.select_trusted_documents(docs, labels)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with surrogates keyed by the session's `PII_SECRET_CONF` setting."""
    secret = spark.conf.get(PII_SECRET_CONF, EXAMPLE_PII_SECRET).encode()
    return pii.pseudonymize(read(spark, data_dir, "documents"), secret).select(
        "doc_id", "text", F.size("entities").cast("long").alias("n_replaced")
    )
