"""Tests for the CLI commands that run incremental jobs, streams and queries on feeds."""

import pytest

from marketmill.jobs.business_reports import CATEGORY_TOTALS
from marketmill.jobs.monthly_backfill import read_monthly_gmv
from marketmill.jobs.warehouse import read_fact
from marketmill.plans import catalog
from marketmill.sources import feeds
from marketmill.streaming.payment_totals import read_payment_totals
from tests import made_up


@pytest.fixture
def deliveries(tmp_path):
    """Write the worked example as two CSV batches, with the last four orders in the second."""
    rows = made_up.worked_example()
    orders = rows[feeds.ORDERS]
    return (
        made_up.write_csv_feeds(
            tmp_path / "early", {**rows, feeds.ORDERS: orders[:-4]}
        ),
        made_up.write_csv_feeds(tmp_path / "late", {feeds.ORDERS: orders[-4:]}),
    )


def test_query_reads_csv_or_parquet_and_prints_or_saves(
    spark, command, example_dir, tmp_path, capsys
):
    csv_dir = made_up.write_csv_feeds(tmp_path / "feeds", made_up.worked_example())
    command(f"query top_categories_total_gmv --feed-dir {csv_dir}")
    assert "bedding" in capsys.readouterr().out
    command(
        f"query top_categories_total_gmv --feed-dir {example_dir} --output-dir {tmp_path}"
    )
    assert CATEGORY_TOTALS.read(spark, tmp_path).count() == 3


def test_help_describes_every_query(command, capsys):
    with pytest.raises(SystemExit):
        command("query --help")
    text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__}" in text
        for name, query in catalog.QUERIES.items()
    )
