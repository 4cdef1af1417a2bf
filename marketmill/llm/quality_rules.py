"""Rule-based cleaning that filters lines, then flags documents by how much text was removed.

All computation is per row, so the corpus is scanned once with no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm import text
from marketmill.llm.rows import unwrap_row, wrap_row

RULES = ("boilerplate", "navigation", "punctuation")

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "copyright ©",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of service",
    "terms of use",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)
# Link captions that count as navigation when they make up a whole line.
NAVIGATION_CAPTIONS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)

_MENU_SEPARATOR = r"[|>›•·](?<=\s.)\s"
_SYMBOL = r"[#*$%&|<>]"
_SYMBOL_BURST = r"[!?#*$%&|<>~^=]{2,}"
_SENTENCE_END = r"[.!?…:;。！？।؟][\"'”’»)\]」]*$"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Quality rule thresholds. The `*_per_word` ratios are relative to a single line's word count."""

    boilerplate_line_chars: int = 200
    separators_per_word: float = 0.2
    bursts_per_word: float = 0.3
    lost_percent: int = 50
    repeated_percent: int = 20
    min_words: int = 10


def clean_lines(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove lines that fail a quality rule and flag which documents to keep.

    A line fails `boilerplate` if it is short and contains a boilerplate phrase; `navigation` if it
    is a link caption or a list with menu separators; and `punctuation` if it lacks terminal
    punctuation or has too many runs of symbols. Blank lines are preserved.

    The following columns are added to each row:

    - `clean_text`, `n_<rule>_lines` (each line counts toward the first rule it fails), and
      `lost_chars` (characters in the words of removed lines);
    - statistics of the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank
      lines that duplicate an earlier line) and `n_repeat_words` (words in a repeated five-word
      window);
    - `base_failed` (too few words or too many repeated words) and `kept` (passes those checks and
      loses at most `thresholds.lost_percent` of `word_chars`).

    Null text is treated as empty and rejected. Rows are evaluated independently and in full,
    regardless of id or length, so duplicate rows get identical results and empty input returns no
    rows. A document exactly at a threshold is kept. Output columns replace input columns of the
    same name.
    """
    with_stats = docs.select(
        wrap_row(docs),
        F.inline(F.array(text.let(text.split_words("text"), _word_stats))),
    ).select(
        "*",
        F.inline(
            F.array(
                text.let(
                    text.split_lines("row.text"),
                    lambda lines: _apply_line_rules(lines, thresholds),
                )
            )
        ),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.repeated_percent * n_words
    )
    is_within_loss_limit = 100 * F.col("lost_chars") <= thresholds.lost_percent * F.col(
        "word_chars"
    )
    return unwrap_row(
        with_stats,
        {
            **{name: F.col(name) for name in with_stats.columns[1:]},
            "n_symbols": text.count_matches("row.text", _SYMBOL),
            "base_failed": base_failed,
            "kept": ~base_failed & is_within_loss_limit,
        },
    )


def _apply_line_rules(lines: Column, thresholds: QualityThresholds) -> Column:
    def summarize_lines(tagged_lines: Column) -> Column:
        def filter_lines(predicate) -> Column:
            return F.filter(tagged_lines, lambda entry: predicate(entry["rule"]))[
                "line"
            ]

        removed_text = F.array_join(filter_lines(F.isnotnull), "\n")
        non_blank_lines = F.filter(lines, lambda line: line.rlike(text.WORD_PATTERN))
        n_dup_lines = text.let(
            non_blank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        )
        return F.struct(
            F.array_join(filter_lines(F.isnull), "\n").alias("clean_text"),
            text.total(text.split_words(removed_text), F.length).alias("lost_chars"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            *(
                F.size(filter_lines(F.lit(rule).eqNullSafe))
                .cast("long")
                .alias(f"n_{rule}_lines")
                for rule in RULES
            ),
        )

    def tag_line(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(text.WHITE_SPACE))
        rule = text.let(trimmed, lambda content: _failed_rule(content, thresholds))
        return F.struct(line.alias("line"), rule.alias("rule"))

    return text.let(F.transform(lines, tag_line), summarize_lines)


def _failed_rule(line: Column, thresholds: QualityThresholds) -> Column:
    def is_frequent(pattern: str, max_per_word: float) -> Column:
        return text.let(
            text.count_matches(line, pattern),
            lambda count: (count >= 2)
            & (count > max_per_word * text.count_matches(line, text.WORD_PATTERN)),
        )

    is_short = F.length(line) <= thresholds.boilerplate_line_chars
    is_boilerplate = is_short & F.lower(line).rlike(
        _build_alternation(BOILERPLATE_PHRASES)
    )
    is_caption = is_short & F.lower(line).rlike(
        rf"^\PL*+{_build_alternation(NAVIGATION_CAPTIONS)}\PL*+$"
    )
    ends_sentence = F.substring(line, -4, 4).rlike(_SENTENCE_END)
    return (
        F.when(line == "", F.lit(None).cast("string"))
        .when(is_boilerplate, "boilerplate")
        .when(
            is_caption | is_frequent(_MENU_SEPARATOR, thresholds.separators_per_word),
            "navigation",
        )
        .when(
            ~ends_sentence | is_frequent(_SYMBOL_BURST, thresholds.bursts_per_word),
            "punctuation",
        )
    )


def _build_alternation(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})"


def _word_stats(words: Column) -> Column:
    hashes = text.map_sliding_windows(
        words, _REPEAT_WINDOW, lambda window: F.xxhash64(*window)
    )
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        text.let(hashes, _count_words_in_repeated_windows).alias("n_repeat_words"),
    )


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting by hash makes duplicate windows adjacent. Most texts have none and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_window = F.get(sorted_windows, i - 1)
            next_window = F.get(sorted_windows, i + 1)
            return (prev_window["hash"] == window["hash"]) | (
                next_window["hash"] == window["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return text.total(gaps, lambda gap: F.least(gap, F.lit(_REPEAT_WINDOW)))

    windows = F.transform(
        hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        text.let(
            text.let(F.sort_array(windows), find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)
