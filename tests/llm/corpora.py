"""Small synthetic test corpora and shared pure-Python reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "row",
    "row_key",
    "key",
    "node",
    "block",
    "count",
    "group",
    "position",
    "a.b c",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def generate_text(seed, n_words, vocabulary=5000):
    """Generate sentences of synthetic words mixed with common stop words."""
    rng = random.Random(seed)
    words, starts_sentence = [], True
    for _ in range(n_words):
        word_id = rng.randrange(vocabulary)
        synthetic_word = "".join(
            "ba ke di mo lu ra se ti no fu".split()[int(d)] for d in f"{word_id:02}"
        )
        word = (
            rng.choice(["the", "of", "and", "to", "in", "a"])
            if word_id % 3 == 0
            else synthetic_word
        )
        ends_sentence = rng.random() < 0.1
        words.append((word.title() if starts_sentence else word) + "." * ends_sentence)
        starts_sentence = ends_sentence
    return " ".join(words).rstrip(".") + "."


def edge_case_rows():
    """Return rows covering null, empty, blank and very long text, null and duplicate IDs, and duplicate rows."""
    passage = generate_text("shared", 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "\n".join(generate_text(line, 100) for line in range(400))),
        (9005, "Ünï cödé 😀 İSTANBUL \x00 ΟΔΟΣ 漢字 é <|endoftext|> it's\n"),
        (9006, passage),
        (9006, passage),
        (9006, generate_text("other", 30) + "\n" + passage),
        (-5, "  " + passage + "\r\n"),
        (None, passage),
        (None, generate_text("no id", 40)),
        (None, None),
    ]


def make_corpus(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows, adding `CLASHING_COLUMNS`."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(padded_rows, num_partitions), SCHEMA
    )
    return df.select(
        "*", *(F.lit("kept").alias(name) for name in CLASHING_COLUMNS)
    ).checkpoint()


def row_counts(df, *columns):
    """Count the occurrences of each distinct row over the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_carries_other_columns(df):
    assert set(row_counts(df, *(f"`{name}`" for name in CLASHING_COLUMNS))) == {
        ("kept",) * len(CLASHING_COLUMNS)
    }


def components(n_nodes, edges):
    """Return the connected component of each node, as a set of node indices."""
    node_components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if node_components[a] is not node_components[b]:
            node_components[a] |= node_components[b]
            for member in node_components[b]:
                node_components[member] = node_components[a]
    return node_components


def min_non_null(ids):
    return min((value for value in ids if value is not None), default=None)
