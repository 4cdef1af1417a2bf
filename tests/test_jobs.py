"""End-to-end tests for the load, report jobs, dashboard and resumable refresh on CSV feeds."""

import csv
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from marketmill import Marketplace
from marketmill.jobs import (
    charts,
    customer_reports,
    dashboard,
    forecast_reports,
    named_reports,
    quarantine,
    refresh,
    warehouse,
)
from marketmill.jobs.outputs import control_totals
from marketmill.operators import demand
from marketmill.plans import forecasts, sql
from marketmill.sources import feeds
from marketmill.sources.reports import read_forecasts
from marketmill.sources.tables import read_table
from tests import made_up
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Run one uninterrupted refresh on the dirty feeds and return its directories."""
    root = tmp_path_factory.mktemp("refresh")
    feed_dir = made_up.write_csv_feeds(root / "feeds", made_up.generate_dirty_feeds())
    completed_phases = refresh.full_refresh(
        spark, feed_dir, root / "warehouse", root / "reports", "monday"
    )
    assert completed_phases == list(refresh.PHASES)
    return SimpleNamespace(
        feeds=feed_dir, warehouse=root / "warehouse", reports=root / "reports"
    )


def stop(*_):
    raise InterruptedError


def test_staging_tables(spark, run, messy):
    from_csv = Marketplace.from_folder(spark, run.feeds)
    for feed in feeds.FEEDS:
        expected = messy.staged(feed).collect()
        stored = warehouse.read_warehouse_table(
            spark, run.warehouse, feed.staging_table
        )
        assert_same_rows(stored.collect(), expected)
        assert_same_rows(from_csv.staged(feed).collect(), expected)


def test_forecast_rerun_overwrites_previous_outputs(spark, run, tmp_path, command):
    cli_args = f"forecast --warehouse {run.warehouse} --output-dir {tmp_path}"
    command(cli_args)
    command(f"{cli_args} --categories 1 --test-weeks 4 --future-weeks 5")
    assert forecast_reports.read_scored_forecasts(spark, tmp_path).count() == 5
    assert len(list(tmp_path.glob("forecasts/*=*"))) == 1


def test_forecast_fails_on_short_series_before_writing(spark, run, tmp_path):
    with pytest.raises(demand.ShortSeriesError):
        forecast_reports.save_forecast_reports(
            spark, run.warehouse, tmp_path, test_weeks=70
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("phase", refresh.REPORT_PHASES)
def test_reports_require_fact_table(spark, tmp_path, phase):
    job, _ = refresh.REPORT_PHASES[phase]
    with pytest.raises(FileNotFoundError, match="fact_orders"):
        job(spark, tmp_path, tmp_path / "reports")
    with pytest.raises(RuntimeError, match="No load has finished"):
        refresh.full_refresh(spark, tmp_path, tmp_path, tmp_path, "monday", [phase])


def test_load_fails_on_missing_feed_before_writing(spark, tmp_path, command):
    feed_dir = Path(
        made_up.write_csv_feeds(tmp_path / "feeds", made_up.worked_example())
    )
    (feed_dir / "sellers.csv").rename(feed_dir / "vendors.csv")
    cli_args = f"load --feed-dir {feed_dir} --warehouse {tmp_path / 'warehouse'}"
    with pytest.raises(FileNotFoundError, match="sellers"):
        command(cli_args)
    assert not (tmp_path / "warehouse").exists()

    command(f"{cli_args} --file-names sellers=vendors.csv --usd-rate 0.5")
    fact = warehouse.read_fact(spark, tmp_path / "warehouse")
    assert fact.filter("order_id = 'o5'").first().item_gmv_usd == 50


def test_refresh_resumes_without_reloading(spark, run, tmp_path, monkeypatch):
    dirs = (run.feeds, tmp_path / "warehouse", tmp_path / "reports")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(customer_reports.rfm, "customer_kpis", stop)
        refresh.full_refresh(spark, *dirs, "monday")
    assert refresh.full_refresh(spark, *dirs, "monday") == ["customers"]
    assert refresh.full_refresh(spark, *dirs, "monday") == []
    outputs = refresh.refresh_outputs(spark, *dirs[1:]).collect()
    assert len(outputs) == 34
    assert_same_rows(
        outputs, refresh.refresh_outputs(spark, run.warehouse, run.reports).collect()
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.model, "fact_orders", stop)
        refresh.full_refresh(spark, *dirs, "tuesday")
    with pytest.raises(RuntimeError, match="No load has finished"):
        refresh.full_refresh(spark, *dirs, "tuesday", ["business"])
    assert refresh.full_refresh(spark, *dirs, "tuesday") == list(refresh.PHASES)
    assert_same_rows(refresh.refresh_outputs(spark, *dirs[1:]).collect(), outputs)


def test_only_panels_with_missing_reports_are_empty(spark, run, tmp_path, caplog):
    sizes = dashboard.PanelSizes(top_sellers=3, sampled_items=100, retention_months=2)
    dirs = (run.reports / "business", tmp_path / "nowhere", tmp_path)
    panels = dashboard.save_dashboard_extracts(spark, *dirs, sizes)
    counts = dict(control_totals(spark, panels, tmp_path).drop("total").collect())
    assert (counts["top_sellers"], counts["price_review_sample"]) == (3, 100)
    empty_panels = {name for name, count in counts.items() if not count}
    assert empty_panels == {"retention_matrix", "rfm_segment_sizes", "longest_churned"}
    assert_same_rows(
        dashboard.CUSTOMER_KPIS.read(spark, tmp_path).collect(), [(0, 0, "N/A")]
    )
    assert "cohort_retention" in caplog.text


def test_accepted_and_quarantined_rows_reconcile_with_feed(
    spark, run, messy, tmp_path, command
):
    for _ in range(2):
        command(f"quarantine --feed-dir {run.feeds} --warehouse {tmp_path}")
    accepted = read_table(spark, tmp_path, quarantine.ACCEPTED)
    quarantined = read_table(spark, tmp_path, quarantine.QUARANTINED)
    assert quarantined.select("reason").distinct().count() == 5
    combined = accepted.unionByName(quarantined.drop("reason"))
    assert_same_rows(combined.collect(), messy.raw(feeds.ORDERS).distinct().collect())


def test_forecast_summary_fails_when_top_category_has_short_series(spark, example_dir):
    with pytest.raises(demand.ShortSeriesError):
        forecasts.forecast_summary(spark, example_dir)


def test_query_errors_identify_missing_report_or_table(
    spark, run, tmp_path, command, capsys
):
    command(f"query top_categories_by_gmv --warehouse {run.warehouse}")
    assert "kites" in capsys.readouterr().out
    with pytest.raises(ValueError, match="gmv_cube"):
        command(f"query gmv_cube --warehouse {run.warehouse}")
    with pytest.raises(FileNotFoundError, match="fact_orders"):
        named_reports.run_named_report(spark, tmp_path, "order_level")


def test_forecast_page(spark, run, tmp_path, command):
    forecast_dir = run.reports / "forecast"
    rows = (
        read_forecasts(spark, forecast_dir).orderBy("category", "week_start").collect()
    )
    keys = sorted({row.category_key for row in rows})
    errors = sorted(
        row[::-1]
        for row in forecast_reports.METRICS.read(spark, forecast_dir).collect()
    )
    for option, key in [
        ("", keys[0]),
        *((f"--category-key {k}", k) for k in (keys[-1], "none")),
    ]:
        command(
            f"forecast-page --forecast-dir {forecast_dir} --output-dir {tmp_path} {option}"
        )
        page = charts.read_forecast_page(spark, tmp_path).orderBy("position").collect()
        accuracy, choices, forecast = (
            [row for row in page if row.panel == name]
            for name in ("accuracy", "choices", "forecast")
        )
        assert [(row.mape_pct, row.category) for row in accuracy] == errors
        assert [(row.position, row.category_key) for row in choices] == list(
            enumerate(keys, 1)
        )
        assert [row[-3:] for row in forecast] == [
            row[-3:] for row in rows if row.category_key == key
        ]


def test_charts_are_empty_when_reports_are_missing(spark, tmp_path, command, caplog):
    charts.save_forecast_page(spark, tmp_path / "nowhere", tmp_path)
    assert charts.read_forecast_page(spark, tmp_path).isEmpty()
    command(
        f"trend-lines --business-dir {tmp_path / 'nowhere'} --output-dir {tmp_path}"
    )
    lines = charts.TREND_LINES.read(spark, tmp_path).collect()
    assert [row[1:] for row in lines] == [(0, *[None] * 7)] * 2
    assert "forecasts" in caplog.text and "delivery_time_vs_rating" in caplog.text
