"""Replace PII and credentials with realistic surrogates, consistently across a corpus.

Mentions are normalized so that "+1 (212) 555-0100" and "212.555.0100" resolve to the same entity.
Each entity gets one surrogate, which is formatted to match each mention it replaces.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm import surrogates
from marketmill.llm.pii_patterns import (
    ANY_ENTITY_PATTERN,
    GIVEN_NAMES,
    ENTITY_PATTERNS,
    TITLES,
    WORD_END,
    WORD_START,
)
from marketmill.llm.rows import ROW_KEY, row_key, stored, unwrap_row, wrap_row
from marketmill.llm.text import null_to_empty
from marketmill.operators.joins import join_aggregate

_SEPARATOR_SENSITIVE_TYPES = ("secret", "email", "ip_address", "ipv6_address")
_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_NAME_WORD = r"\p{Lu}\p{Ll}{1,30}+(?:\p{Lu}\p{Ll}{1,30}+)?"
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_GIVEN_NAME = f"(?:{'|'.join(chain(*GIVEN_NAMES.values()))}) "
# The lookahead for a second capitalized word skips the long alternations for most words.
_PERSON_NAME = (
    rf"(?=\p{{Lu}}){WORD_START}(?=\p{{L}}{{1,30}}+\.? \p{{Lu}})"
    rf"(?:(?:{_TITLE}){{1,3}}+|(?={_GIVEN_NAME}{_NAME_WORD}))"
    rf"({_NAME_WORD}(?:[ -](?!{_TITLE}){_NAME_WORD}){{0,2}}){WORD_END}"
)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with surrogates and list the (kind, surrogate) pairs in `entities`.

    Detects the entity types in `pii_patterns.ENTITY_PATTERNS`, plus names that follow a title or
    start with a known given name. Each word of a detected name is replaced throughout the document.
    Surrogates preserve separators, case and script, and the gender of given names and name endings.
    An entity has the same surrogate in all documents, and distinct entities never share one.

    The result is deterministic for a given `key` and corpus. Query plans and the checkpoint
    directory can expose the key or the original values, so secure both like the corpus itself.

    Null, empty and PII-free texts are unchanged, and long texts are scanned in full. IDs may be
    null or duplicated, duplicate rows get identical results, and empty input yields empty output.
    Other columns are passed through, except that an existing `entities` column is overwritten.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    mentions = stored(extract_mentions(docs).distinct(), "mentions")
    surrogate_lookup = surrogates.assign_surrogates(
        mentions.select("kind", "identity").distinct(), key
    )
    entity = F.struct(
        "kind", F.concat("head", _format_surrogate(), "tail").alias("surrogate")
    )
    edits = (
        mentions.join(surrogate_lookup, ["kind", "identity"])
        .groupBy(ROW_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("number", entity.alias("entity")))
            ).alias("edits"),
            F.collect_set(F.when(F.col("kind") == "name", F.col("body"))).alias(
                "names"
            ),
        )
    )
    original_text = F.col("row.text")
    entities = F.col("edits.entity")
    segments = F.split(original_text, _mention_pattern(F.col("names")), -1)
    rewritten = F.zip_with(
        segments,
        entities,
        lambda segment, replacement: F.concat_ws("", segment, replacement["surrogate"]),
    )
    return unwrap_row(
        join_aggregate(docs.select(row_key(docs), wrap_row(docs)), edits, ROW_KEY),
        {
            "text": F.when(entities.isNull(), original_text).otherwise(
                F.array_join(rewritten, "")
            ),
            "entities": F.coalesce(entities, F.array()),
        },
    )


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention: `row_key`, `number`, `kind`, `head`, `body`, `tail`, `identity`."""
    person_names = F.regexp_extract_all(null_to_empty("text"), F.lit(_PERSON_NAME), 1)
    name_words = F.array_distinct(
        F.flatten(F.transform(person_names, lambda name: F.split(name, "[ -]")))
    )
    name_variants = F.flatten(
        F.transform(name_words, lambda word: F.array(word, F.upper(word)))
    )
    matches = F.regexp_extract_all(
        null_to_empty("text"), _mention_pattern(name_variants), 0
    )

    mention = F.col("mention")
    entity_type = F.col("kind")
    body = F.col("body")
    type_cases = (
        F.when(mention.rlike(f"^(?:{spec.pattern})$"), name)
        for name, spec in ENTITY_PATTERNS.items()
    )
    prefix = _extract_by_entity_type(
        {name: f"^{spec.head}" for name, spec in ENTITY_PATTERNS.items() if spec.head}
    )
    suffix = _extract_by_entity_type(
        {name: f"{spec.tail}$" for name, spec in ENTITY_PATTERNS.items() if spec.tail}
    )
    body_length = F.length(mention) - F.length("head") - F.length("tail")
    identity = (
        F.when(entity_type == "secret", body)
        .when(entity_type.isin(*_SEPARATOR_SENSITIVE_TYPES), F.lower(body))
        .otherwise(F.lower(F.regexp_replace(body, f"[^{_LETTER_OR_DIGIT}]", "")))
    )
    return (
        docs.select(row_key(docs), F.posexplode(matches).alias("number", "mention"))
        .withColumn("kind", F.coalesce(*type_cases, F.lit("name")))
        .withColumns({"head": prefix, "tail": suffix})
        .withColumn("body", F.substr(mention, F.length("head") + 1, body_length))
        .withColumn("identity", identity)
        .drop("mention")
    )


def _extract_by_entity_type(patterns: dict[str, str]) -> Column:
    """Extract the part of `mention` matching its entity type's pattern, or "" for unlisted types."""
    cases = (
        F.when(F.col("kind") == entity_type, F.regexp_extract("mention", pattern, 0))
        for entity_type, pattern in patterns.items()
    )
    return F.coalesce(*cases, F.lit(""))


def _mention_pattern(name_words: Column) -> Column:
    """Build a per-document regex that matches any structured entity or any of `name_words`."""
    alternatives = F.concat_ws("|", F.lit(ANY_ENTITY_PATTERN), name_words)
    return F.concat(F.lit(f"{WORD_START}(?:"), alternatives, F.lit(f"){WORD_END}"))


def _format_surrogate() -> Column:
    """Format `surrogate` to match the separators and case of the mention's `body`."""
    entity_type = F.col("kind")
    body = F.col("body")
    surrogate = F.col("surrogate")

    def replace_character(character: Column, index: Column) -> Column:
        n_consumed = F.regexp_count(F.left(body, index), F.lit(_LETTER_OR_DIGIT))
        length = F.when(index + 1 < F.length(body), 1).otherwise(F.length(surrogate))
        replacement = F.substr(surrogate, n_consumed + 1, length)
        return F.when(character.rlike(_LETTER_OR_DIGIT), replacement).otherwise(
            character
        )

    def match_case(original: Column, replacement: Column) -> Column:
        return F.when(original != F.lower(original), F.upper(replacement)).otherwise(
            replacement
        )

    characters = F.when(
        entity_type.isin(*_SEPARATOR_SENSITIVE_TYPES), F.split(surrogate, "")
    ).otherwise(F.transform(F.split(body, ""), replace_character))
    formatted_name = F.when(body == F.upper(body), F.upper(surrogate)).otherwise(
        F.initcap(surrogate)
    )
    return F.when(entity_type == "name", formatted_name).otherwise(
        F.array_join(F.zip_with(F.split(body, ""), characters, match_case), "")
    )
