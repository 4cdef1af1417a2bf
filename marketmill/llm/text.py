"""Words and lines as column expressions. White space is the ASCII kind: space, and tab to CR."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """The array of words; empty for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def split_lines(text: Column | str) -> Column:
    """The text split at every LF; null and the empty text are one empty line."""
    return F.split(null_to_empty(text), "\n", -1)


def count_matches(text: Column | str, pattern: str) -> Column:
    """How often a regular expression matches; 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(pattern)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once.

    An expression that is used inside a lambda is otherwise computed again for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """The array 0, 1, ..., count - 1; empty unless `count` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def map_sliding_windows(
    items: Column, length: int, combine: Callable[[list[Column]], Column]
) -> Column:
    """`combine` applied to every run of `length` consecutive items of an array bound by `let`."""
    starts = index_range(F.size(items) - (length - 1))
    return F.transform(
        starts, lambda at: combine([items[at + step] for step in range(length)])
    )


def total(items: Column, amount: Callable[[Column], Column]) -> Column:
    """The sum of `amount` over an array, as a long."""
    return F.aggregate(
        items, F.lit(0).cast("long"), lambda so_far, item: so_far + amount(item)
    )
