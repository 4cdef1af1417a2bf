"""Parse CSV records and fields from text lines, with the same rules for any file size or codec.

A field that starts with a quote ends at the next quote that is not doubled, and may contain commas
and line breaks. In an unquoted field, quotes are literal. A record ends at an LF or CRLF outside
quotes.

Spark's CSV reader cannot split a file with quoted line breaks, because the quote state at the
start of a block is unknown. Instead, this module computes each line's end state for both possible
start states, then composes these transitions within each block and across the blocks of a file.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'
_VALID_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\z"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_INDEXED_LINE_SCHEMA = "file string, block long, line long, value string, is_open boolean, begins boolean, number long"


def read_lines(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Read each line as `value`, with its source `file` and position (`block` and `line`)."""
    return spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return whether `line`, parsed as the start of a record, ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records with `file` and `value` columns, skipping each file's header.

    `lines` must come directly from `read_lines`. Only the text of multiline records is shuffled.
    """
    indexed_lines = (
        _with_quote_transitions(lines)
        .join(F.broadcast(_block_quote_states(lines)), ["file", "block"], "left")
        .fillna({"enters_quoted": False})
        .mapInArrow(_compose_block_offsets, _INDEXED_LINE_SCHEMA)
        .filter("block > 0 or number > 1")
    )
    is_single_line = F.col("begins") & ~F.col("is_open")
    fragments = (
        indexed_lines.filter(~is_single_line)
        .groupBy("file", "block", "number")
        .agg(_concat_lines("line"), F.bool_and("is_open").alias("is_open"))
    )
    # At most two fragments per block are incomplete, and only those are partitioned by file alone.
    starts_record = F.col("number") > 0
    complete_record_key = F.when(
        starts_record & ~F.col("is_open"), F.struct("block", "number")
    )
    file_window = Window.partitionBy("file", "whole").orderBy("block", "number")
    multiline_records = (
        fragments.withColumn("whole", complete_record_key)
        .withColumn("record", F.count_if(starts_record).over(file_window))
        .groupBy("file", "whole", "record")
        .agg(_concat_lines("block"))
    )
    return (
        indexed_lines.filter(is_single_line)
        .select("file", "value")
        .union(multiline_records.select("file", "value"))
    )


def with_fields(records: DataFrame, max_fields: Column) -> DataFrame:
    """Drop blank records and split the rest into a `fields` array, keeping enclosing quotes.

    Malformed quoting or more than `max_fields` fields raises an error, even with column pruning.
    """
    value = F.col("value")
    record = F.col("record")
    fields = F.col("fields")
    without_cr = F.when(
        value.endswith("\r"), F.left(value, F.length(value) - 1)
    ).otherwise(value)
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    parsed_fields = (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(record.rlike(_VALID_RECORD_PATTERN), regex_fields)
        .otherwise(_raise_file_error("Badly quoted CSV record"))
    )
    validated_fields = F.when(F.size(fields) <= max_fields, fields).otherwise(
        _raise_file_error("Surplus CSV field")
    )
    return (
        records.filter(~value.isin("", "\r"))
        .withColumn("record", without_cr)
        .withColumn("fields", parsed_fields)
        .withColumn("fields", F.explode(F.array(validated_fields)))
    )


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes if the field is quoted."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Flag lines that end inside quotes when starting outside (`opens`) or inside (`stays`)."""
    value = F.col("value")
    stays_quoted = ~value.contains('"') | F.concat(F.lit('"'), value).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
    return lines.withColumns(
        {"opens": has_unclosed_quote(value), "stays": stays_quoted}
    )


def _compose_transitions(
    transitions: DataFrame, running_window: WindowSpec
) -> DataFrame:
    """Replace each row's `opens` and `stays` with the cumulative transition through that row.

    A row either sets the quote state to a constant, toggles it or leaves it unchanged, so only
    the toggles after the last constant transition matter.
    """
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    flipped = F.col("flipped")
    base_state = F.last(
        F.when(opens_quote == stays_quoted, opens_quote != flipped), ignorenulls=True
    ).over(running_window)
    toggle_count = F.count_if(opens_quote & ~stays_quoted).over(running_window)
    return transitions.withColumn("flipped", toggle_count % 2 == 1).withColumns(
        {
            "opens": F.coalesce(base_state, F.lit(False)) != flipped,
            "stays": F.coalesce(base_state, F.lit(True)) != flipped,
        }
    )


def _compose_block_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Number each block's records by applying the `_compose_transitions` logic during the scan."""
    current_block = None
    for batch in batches:
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        boundaries = (
            np.flatnonzero(np.diff(file_ids) | np.diff(batch["block"].to_numpy())) + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            chunk = batch.slice(start, end - start)
            if (
                block := (chunk["file"][0].as_py(), chunk["block"][0].as_py())
            ) != current_block:
                current_block = block
                was_open = chunk["enters_quoted"][0].as_py()
                record_count = 0
            opens_quote = np.asarray(chunk["opens"])
            stays_quoted = np.asarray(chunk["stays"])
            flipped = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
            last_constant_index = np.maximum.accumulate(
                (opens_quote == stays_quoted) * np.arange(1, len(chunk) + 1)
            )
            is_open = (
                np.append(was_open, opens_quote != flipped)[last_constant_index]
                != flipped
            )
            starts_record = ~np.append(was_open, is_open[:-1])
            record_numbers = record_count + np.cumsum(starts_record)
            was_open = is_open[-1]
            record_count = record_numbers[-1]
            input_columns = {
                name: chunk[name] for name in ("file", "block", "line", "value")
            }
            yield pa.record_batch(
                input_columns
                | {
                    "is_open": is_open,
                    "begins": starts_record,
                    "number": record_numbers,
                }
            )


def _block_quote_states(lines: DataFrame) -> DataFrame:
    """Compute `enters_quoted` for each block, collapsing its quote-free lines into one row."""
    line = (
        F.when(F.col("value").contains('"'), F.col("line")).otherwise(-1).alias("line")
    )
    transitions = (
        _with_quote_transitions(lines)
        .select("file", "block", line, "opens", "stays")
        .distinct()
    )
    block_transitions = (
        _compose_transitions(
            transitions, Window.partitionBy("file", "block").orderBy("line")
        )
        .groupBy("file", "block")
        .agg(
            F.max_by("opens", "line").alias("opens"),
            F.max_by("stays", "line").alias("stays"),
        )
    )
    file_window = Window.partitionBy("file").orderBy("block")
    unclosed_at_eof = F.col("opens") & F.lead("block").over(file_window).isNull()
    enters_quoted = F.when(
        unclosed_at_eof, _raise_file_error("Badly quoted CSV record")
    ).otherwise(F.lag("opens").over(file_window))
    return _compose_transitions(block_transitions, file_window).select(
        "file", "block", enters_quoted.alias("enters_quoted")
    )


def _concat_lines(order: str) -> Column:
    values = F.sort_array(F.collect_list(F.struct(order, "value")))["value"]
    return F.array_join(values, "\n").alias("value")


def _raise_file_error(message: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"{message} in "), "file"))
