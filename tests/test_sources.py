"""Round-trip tests for CSV feeds, reports, saved forecasts and Parquet tables."""

import csv
import gzip
import random
from datetime import date
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.clientserver import JavaClient
from pyspark.sql import functions as F

from marketmill import Marketplace
from marketmill.sources import feeds, files, reports, tables
from marketmill.sources.csv import MISSING_TOKENS, read_csv_feed
from marketmill.streaming.payment_totals import (
    read_payment_totals,
    start_payment_totals,
)
from marketmill.streaming.staging import read_staged, start_staging
from tests.comparing import assert_same_rows

# Synthetic edge cases for CSV parsing.
QUOTES_AND_ESCAPES = ['"', '""', ' "a" ', '",', "a\\", '\\",b']
ONE_LINE_TEXTS = [*QUOTES_AND_ESCAPES, " lead", "trail ", " ", "\t", "#", "é😡", "Na"]
LINE_BREAKS = ["a\nb", "a\r\nb", "a\rb", "\n", "\n\n", '"\n"', 'a "line"\n' * 400]
EDGE_CASE_TEXTS = [*ONE_LINE_TEXTS, *LINE_BREAKS, "x" * 40_000]
FEED = feeds.TRANSLATIONS
HEADER = list(FEED.declared)


def write(path, rows, line_end="\n"):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_feed_text_is_unchanged(spark, tmp_path, line_end):
    rows = [(text, text) for text in EDGE_CASE_TEXTS] * 2 + [("last", None)]
    write(tmp_path / "category_translation.csv", [HEADER, *rows], line_end)
    assert_same_rows(read_csv_feed(spark, tmp_path, FEED).collect(), rows)


@pytest.mark.parametrize("block_bytes", ["20011", "1g"])
def test_random_text_round_trips_through_feed_and_report(
    spark, tmp_path, settings, block_bytes
):
    rng = random.Random(4)

    def generate_text():
        """Return a random string of characters that exercise CSV parsing."""
        return "".join(rng.choices('"",\\\n\r \t#aé😡\0', k=rng.randint(1, 8)))

    rows = [(generate_text(), generate_text()) for _ in range(20_000)]
    write(tmp_path / "category_translation.csv", [HEADER, *rows])
    with settings({"spark.sql.files.maxPartitionBytes": block_bytes}):
        reports.save_report(read_csv_feed(spark, tmp_path, FEED), tmp_path, "report")
    assert_same_rows(
        reports.read_report(spark, tmp_path, "report", FEED.schema).collect(), rows
    )


def test_missing_tokens_and_quoted_empty_fields_are_null(spark, tmp_path):
    lines = [
        ",".join(HEADER),
        *(f'{token},"{token}"' for token in ("", *MISSING_TOKENS)),
    ]
    (tmp_path / "category_translation.csv").write_text(
        "\n".join(lines), encoding="utf-8-sig"
    )
    assert_same_rows(read_csv_feed(spark, tmp_path, FEED).collect(), [(None, None)] * 9)


def test_columns_are_resolved_by_name_and_extras_pass_through(spark, tmp_path):
    header = ["ext.note", *reversed(feeds.PAYMENTS.declared)]
    rows = [
        ("007", "12.50", "3", "card", "1", "01"),
        ("x", "free", "2.5", "card", "one", "02"),
    ]
    write(tmp_path / "export 1.csv", [header, *rows])
    payments = read_csv_feed(spark, tmp_path, feeds.PAYMENTS, "export 1.csv")
    assert payments.columns == [*feeds.PAYMENTS.declared, "ext.note"]
    expected = [
        ("01", 1, "card", 3, Decimal("12.50"), "007"),
        ("02", None, "card", None, None, "x"),
    ]
    assert_same_rows(payments.collect(), expected)


def payment_totals(spark, base_dir, read_mode, batches):
    """Write each column dict to a CSV or Parquet file and return batch or streaming totals."""
    input_dir = base_dir / (
        "order_payments.csv" if "csv" in read_mode else "raw_order_payments.parquet"
    )
    input_dir.mkdir()
    for i, columns in enumerate(batches):
        if "csv" in read_mode:
            write(input_dir / f"{i}.csv", [columns, *zip(*columns.values())])
        else:
            pq.write_table(pa.table(columns), input_dir / f"{i}.parquet")
    if "stream" not in read_mode:
        return Marketplace.from_folder(spark, base_dir).payment_totals().collect()
    start_payment_totals(spark, input_dir, base_dir / "target").wait()
    return read_payment_totals(spark, base_dir / "target").collect()


@pytest.mark.parametrize("way", ["csv", "parquet", "csv stream", "parquet stream"])
def test_payment_deduplication_includes_undeclared_columns(spark, tmp_path, way):
    payment = {
        "order_id": ["o1"],
        "payment_installments": [1],
        "payment_value": [Decimal("5.00")],
    }
    batches = [payment, *({**payment, "attempt": [attempt]} for attempt in (2, 2))]
    assert_same_rows(
        payment_totals(spark, tmp_path, way, batches), [("o1", 10, 2, 2, 1)]
    )


@pytest.mark.parametrize("way", ["csv", "parquet", "csv stream", "parquet stream"])
def test_all_readers_report_missing_required_column(spark, tmp_path, way):
    with pytest.raises(Exception, match=r"lacks the columns \['payment_value'\]"):
        payment_totals(
            spark, tmp_path, way, [{"order_id": ["o1"], "payment_installments": [1]}]
        )


def test_reading_many_files_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    for i in range(2000):
        rows = [HEADER, (i, "x")] if i % 2 else [HEADER[::-1], ("x", i)]
        write(tmp_path / "category_translation.csv" / f"{i}.csv", rows)
    original_send, calls = JavaClient.send_command, []

    def count_and_send(client, command, *args, **kwargs):
        calls.append(command.startswith("c\n"))
        return original_send(client, command, *args, **kwargs)

    monkeypatch.setattr(JavaClient, "send_command", count_and_send)
    rows = read_csv_feed(spark, tmp_path, FEED).collect()
    assert_same_rows(rows, [(str(i), "x") for i in range(2000)])
    assert 0 < sum(calls) < 2000


def test_each_feed_file_is_parsed_with_its_own_header(spark, tmp_path):
    input_dir = tmp_path / "category_translation.csv"
    write(input_dir / "a [1] 100%.csv", [HEADER, ("a", "A")])
    write(input_dir / "b.csv", [HEADER[::-1], ("B", "b")], line_end="\r\n")
    write(input_dir / "later" / "c.csv", [[*HEADER, "note"], ("c", "C", "new")])
    write(input_dir / "_ignored.csv", [HEADER, ("x", "X")])
    write(input_dir / "empty.csv", [])
    (input_dir / "d.csv.gz").write_bytes(
        gzip.compress(f"{HEADER[1]},{HEADER[0]}\nD,d\n".encode())
    )
    expected = [("a", "A", None), ("b", "B", None), ("c", "C", "new"), ("d", "D", None)]
    assert_same_rows(read_csv_feed(spark, tmp_path, FEED).collect(), expected)


@pytest.fixture
def small_blocks(settings):
    """Use small input splits so that split boundaries fall inside records."""
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "997",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        yield


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "texts", [ONE_LINE_TEXTS, EDGE_CASE_TEXTS], ids=["plain", "line breaks"]
)
def test_large_file_is_read_in_multiple_partitions(spark, tmp_path, texts, line_end):
    short_texts = [text for text in texts if len(text) < 10]
    rows = [*product(short_texts, repeat=2), *zip(texts, texts), tuple(HEADER)]
    write(tmp_path / "category_translation.csv", [HEADER, *rows, []], line_end)
    actual = (
        read_csv_feed(spark, tmp_path, FEED)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.task for row in actual}) > 1
    assert_same_rows((row[:2] for row in actual), rows)


@pytest.fixture(params=["one block", "many blocks", "gzip", "stream"])
def read_body(request, spark, tmp_path, settings):
    """Yield a function that prepends a header to a CSV body and reads it in the requested mode."""
    input_dir = tmp_path / "category_translation.csv"
    target = tmp_path / "target"
    input_dir.mkdir()

    def read(body):
        content = f"{','.join(HEADER)}\n{body}".encode()
        if request.param == "gzip":
            (input_dir / "delivered.csv.gz").write_bytes(gzip.compress(content))
        else:
            (input_dir / "delivered.csv").write_bytes(content)
        if request.param == "stream":
            start_staging(spark, FEED, input_dir, target).wait()
            return read_staged(spark, FEED, target).collect()
        return read_csv_feed(spark, tmp_path, FEED).collect()

    block_bytes = 10**9 if request.param == "one block" else 7
    with settings({"spark.sql.files.maxPartitionBytes": block_bytes}):
        yield read


@pytest.mark.parametrize(
    "breaks", [{}, {'e,"1\r\n\n""\n,2"\r\n': ("e", '1\r\n\n"\n,2')}]
)
def test_all_read_modes_return_same_rows(read_body, breaks):
    # Synthetic edge cases for CSV parsing.
    records = {
        'a,12" ruler\n': ("a", '12" ruler'),
        **breaks,
        'b,"x\r"\r\n': ("b", "x\r"),
        "c,d\r\n\r\n": ("c", "d"),
        "short\n": ("short", None),
        '7" disc,"last"': ('7" disc', "last"),
    }
    assert_same_rows(read_body("".join(records)), records.values())


@pytest.mark.parametrize(
    ("body", "problem"),
    # Synthetic, intentionally malformed records.
    [
        ('a,"open\nb,c\nd,e\nf,g\n', "Badly quoted"),
        ('a,"closed" early\n', "Badly quoted"),
        ("a,b\na,b,c\n", "Surplus"),
    ],
)
def test_all_read_modes_raise_same_error(read_body, body, problem):
    with pytest.raises(Exception, match=f"{problem}.*delivered.csv"):
        read_body(body)


def test_error_identifies_missing_directory_feed_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_csv_feed(spark, tmp_path / "nowhere", FEED)
    with pytest.raises(FileNotFoundError, match="category_translation"):
        read_csv_feed(spark, tmp_path, FEED)
    write(tmp_path / "category_translation.csv", [HEADER[:1]])
    with pytest.raises(ValueError, match=HEADER[1]):
        read_csv_feed(spark, tmp_path, FEED)


def test_report_round_trip_preserves_types_and_text(spark, tmp_path):
    schema = "label string, orders bigint, gmv double, day date"
    labels = [*EDGE_CASE_TEXTS, "NA", "label", None]
    rows = [(label, 2**40, 123456789012.34, date(2024, 2, 29)) for label in labels]
    report_df = spark.createDataFrame(
        [*rows, ("", None, None, None)], schema
    ).repartition(4)
    reports.save_report(report_df, tmp_path, "report")
    loaded_df = reports.read_report(spark, tmp_path, "report", schema)
    assert_same_rows(loaded_df.collect(), [*rows, (None,) * 4])


def test_large_amounts_are_saved_exactly_without_scientific_notation(spark, tmp_path):
    amounts = [0.1, 1e7, -15843553.24, 1e8 / 3, 1e300]
    df = spark.createDataFrame(zip(amounts), "amount double").coalesce(1)
    reports.save_report(df, tmp_path, "report")
    (part_file,) = (tmp_path / "report").glob("*.csv")
    assert part_file.read_text().split()[1:5] == [str(amount) for amount in amounts[:4]]
    loaded_df = reports.read_report(spark, tmp_path, "report", "amount double")
    assert [row.amount for row in loaded_df.collect()] == amounts


def test_missing_report_is_empty_with_a_warning(spark, tmp_path, caplog):
    report = reports.read_report(
        spark, tmp_path / "nowhere", "sales", "a string, b bigint"
    )
    assert (report.dtypes, report.count()) == ([("a", "string"), ("b", "bigint")], 0)
    assert "sales" in caplog.text


@pytest.mark.parametrize("schema", ["a bigint, b bigint", "b string, a string"])
def test_report_schema_mismatch_raises(spark, tmp_path, schema):
    reports.save_report(
        spark.createDataFrame([("x", 1)], "a string, b bigint"), tmp_path, "report"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        reports.read_report(spark, tmp_path, "report", schema).collect()


def test_reading_incomplete_output_raises(spark, tmp_path):
    (tmp_path / "output").mkdir()
    with pytest.raises(RuntimeError, match="not saved completely"):
        reports.read_report(spark, tmp_path, "output", "a string")
    with pytest.raises(FileNotFoundError, match="incomplete"):
        tables.read_table(spark, tmp_path, "output")


MONDAY = date(2025, 1, 6)
FORECAST_KEYS = {
    "maps/globes": "maps_globes",
    "maps globes": "maps_globes",
    "kites": "kites",
    "Kites": "Kites",
    "CAFÉ, 100%A+!": "CAFÉ,_100%A+!",
    "007": "007",
    "..": "..",
    "~7E": "~7E",
    "": "",
    "metrics": "metrics",
}


@pytest.fixture(scope="module")
def forecast_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("forecasts")
    rows = [(category, MONDAY, 1 / 3, -0.1, 1e300) for category in FORECAST_KEYS]
    reports.save_forecasts(
        spark.createDataFrame(rows, reports.FORECAST_SCHEMA), output_dir
    )
    reports.save_report(spark.range(3), output_dir, "forecast_metrics")
    return output_dir


def test_forecasts_round_trip_with_partition_key(spark, forecast_dir):
    expected = [
        (name, MONDAY, key, 1 / 3, -0.1, 1e300) for name, key in FORECAST_KEYS.items()
    ]
    assert sorted(reports.read_forecasts(spark, forecast_dir).collect()) == sorted(
        expected
    )
    partition_dirs = {
        path.name.lower() for path in (forecast_dir / reports.FORECASTS).glob("*=*")
    }
    assert len(partition_dirs) == len(set(FORECAST_KEYS.values()))
    assert all(name.isascii() for name in partition_dirs)


def test_reading_forecasts_by_key_prunes_other_partitions(spark, tmp_path):
    rows = [(category, MONDAY, 1.0, 0.0, 2.0) for category in FORECAST_KEYS]
    reports.save_forecasts(
        spark.createDataFrame(rows, reports.FORECAST_SCHEMA), tmp_path
    )
    for path in tmp_path.glob("*/*=kites/*.csv"):
        path.write_text("damaged on purpose")
    selected = reports.read_forecasts(spark, tmp_path, "maps_globes").collect()
    assert {row.category for row in selected} == {"maps/globes", "maps globes"}


def test_missing_forecast_directory_returns_no_rows(spark, tmp_path):
    assert reports.read_forecasts(spark, tmp_path / "nowhere").count() == 0


def test_table_is_fully_overwritten_and_can_be_queried_with_sql(
    spark, tmp_path, settings
):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    with settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        tables.write_table(df, tmp_path, "numbers", "part")
        tables.write_table(df.filter("n = 2"), tmp_path, "numbers", "part")
    assert tables.register_views(spark, tmp_path) == ["numbers"]
    assert_same_rows(spark.sql("select * from numbers").collect(), [(2, "b")])


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    write(tmp_path / "summary" / "notes.csv", [["keep me"]])
    with pytest.raises(FileExistsError, match="notes.csv"):
        reports.save_report(spark.range(1), tmp_path, "summary")
    assert (tmp_path / "summary" / "notes.csv").exists()


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "../a"])
def test_child_path_rejects_unsafe_names(name):
    with pytest.raises(ValueError, match="plain"):
        files.child_path("warehouse", name)
