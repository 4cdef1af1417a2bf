"""CLI for the jobs, streams and queries: `python -m marketmill <command> --help`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession

from marketmill.functions.numbers import DEFAULT_USD_RATE
from marketmill.jobs.business_reports import save_business_reports
from marketmill.jobs.customer_reports import save_customer_reports
from marketmill.jobs.charts import save_forecast_page, save_trend_lines
from marketmill.jobs.dashboard import PanelSizes, save_dashboard_extracts
from marketmill.jobs.forecast_reports import save_forecast_reports
from marketmill.jobs.merge import merge_delivery
from marketmill.jobs.monthly_backfill import backfill_monthly_gmv, store_monthly_gmv
from marketmill.jobs.named_reports import NAMED_REPORTS, run_named_report
from marketmill.jobs.quarantine import quarantine_orders
from marketmill.jobs.refresh import PHASES, full_refresh
from marketmill.jobs.warehouse import load_warehouse
from marketmill.marketplace import Marketplace
from marketmill.plans import catalog
from marketmill.session import build_session
from marketmill.sources import feeds
from marketmill.sources.csv import read_csv_feed
from marketmill.sources.reports import save_report
from marketmill.streaming.arrivals import TriggerConfig
from marketmill.streaming.following import STREAMS, start_stream

AddCommand = Callable[..., argparse.ArgumentParser]

_DIR_OPTION_HELP = {
    "--feed-dir": "folder with the feeds",
    "--warehouse": "folder of the Parquet tables",
    "--target": "folder for the stream's tables and checkpoint",
    "--output-dir": "folder for this job's reports",
    "--reports-dir": "folder for all reports, with a subfolder per phase",
    "--business-dir": "folder with the saved business reports",
    "--customer-dir": "folder with the saved customer reports",
    "--forecast-dir": "folder with the saved forecasts",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command named in `argv`. Omitted options fall back to the job's defaults."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    spark_conf = dict(options.pop("conf", []))
    if "file_names" in options:
        options["file_names"] = dict(options["file_names"])
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketmill").setLevel(logging.INFO)
    job(build_session(settings=spark_conf), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketmill", description="Marketplace analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for add_group in (
        _add_loading_commands,
        _add_reporting_commands,
        _add_analysis_commands,
    ):
        add_group(partial(_add_command, commands))
    return parser


def _add_command(commands, name: str, job: Callable, purpose: str, *folders: str):
    command = commands.add_parser(
        name,
        help=purpose,
        description=purpose,
        argument_default=argparse.SUPPRESS,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.set_defaults(job=job)
    for flag in folders:
        command.add_argument(
            flag, required=True, metavar="FOLDER", help=_DIR_OPTION_HELP[flag]
        )
    command.add_argument(
        "--conf",
        action="append",
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return command


def _add_loading_commands(add: AddCommand) -> None:
    dir_flags = ("--feed-dir", "--warehouse")
    refresh = add(
        "refresh", full_refresh, "run or resume all phases", *dir_flags, "--reports-dir"
    )
    refresh.add_argument(
        "--run-id", required=True, help="repeat it to resume a stopped run"
    )
    refresh.add_argument(
        "--phases", nargs="+", choices=PHASES, help="run only these phases"
    )
    load = add("load", load_warehouse, "load the feeds into the warehouse", *dir_flags)
    add(
        "merge",
        merge_delivery,
        "merge whichever feeds are there into a warehouse",
        *dir_flags,
    )
    backfill = add(
        "backfill",
        _run_backfill,
        "store or restate the monthly category report",
        *dir_flags,
    )
    backfill.add_argument(
        "--late-dir", metavar="FOLDER", help="restate for its orders.csv"
    )
    add("quarantine", _run_quarantine, "set bad order rows aside", *dir_flags)

    for command in (refresh, load, backfill):
        command.add_argument(
            "--usd-rate", type=float, default=DEFAULT_USD_RATE, help="USD per BRL"
        )
    for command in (refresh, load):
        command.add_argument(
            "--file-names",
            nargs="+",
            type=_parse_key_value,
            metavar="FEED=FILE",
            help="if not <feed>.csv",
        )


def _add_reporting_commands(add: AddCommand) -> None:
    dir_flags = ("--warehouse", "--output-dir")
    business = add(
        "business", save_business_reports, "save the sales reports", *dir_flags
    )
    business.add_argument(
        "--top-categories", type=_parse_positive_int, help="categories to chart"
    )
    add(
        "customers",
        save_customer_reports,
        "save the cohort and segment reports",
        *dir_flags,
    )
    forecast = add(
        "forecast", save_forecast_reports, "forecast the top categories", *dir_flags
    )
    forecast.add_argument(
        "--categories", type=_parse_positive_int, help="categories to model"
    )
    forecast.add_argument(
        "--test-weeks", type=_parse_positive_int, help="weeks held out for scoring"
    )
    forecast.add_argument(
        "--future-weeks", type=_parse_positive_int, help="weeks to forecast"
    )

    report_flags = ("--business-dir", "--customer-dir")
    dashboard = add(
        "dashboard",
        _run_dashboard,
        "cut the reports to panels",
        *report_flags,
        "--output-dir",
    )
    for field in fields(PanelSizes):
        flag = "--" + field.name.replace("_", "-")
        dashboard.add_argument(
            flag, type=_parse_positive_int, metavar="N", help=f"default {field.default}"
        )
    report_flags = ("--business-dir", "--output-dir")
    add(
        "trend-lines",
        save_trend_lines,
        "save the lines of the price and delivery charts",
        *report_flags,
    )
    report_flags = ("--forecast-dir", "--output-dir")
    page = add(
        "forecast-page",
        save_forecast_page,
        "cut the forecasts to panels",
        *report_flags,
    )
    page.add_argument("--category-key", help="the forecast to show, if not the first")


def _add_analysis_commands(add: AddCommand) -> None:
    query = add(
        "query", _run_query, "answer one question from the feeds or the stored fact"
    )
    source = query.add_mutually_exclusive_group(required=True)
    for flag in ("--feed-dir", "--warehouse"):
        source.add_argument(flag, metavar="FOLDER", help=_DIR_OPTION_HELP[flag])
    query.add_argument(
        "name", choices=catalog.QUERIES, metavar="name", help="listed below"
    )
    query.add_argument(
        "--output-dir", metavar="FOLDER", help="save all rows, not show the first"
    )
    query.epilog = (
        f"{catalog.describe_queries()}\n\nWith --warehouse:\n    "
        + "\n    ".join(NAMED_REPORTS)
    )

    stream = add(
        "stream",
        _run_stream,
        "update a table as files arrive",
        "--feed-dir",
        "--target",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--files-per-batch", type=_parse_positive_int, help="bounds the work of a batch"
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch every e.g. '1 minute'"
    )


def _run_backfill(
    spark: SparkSession,
    feed_dir: str,
    warehouse: str,
    usd_rate: float,
    late_dir: str | None = None,
) -> None:
    market = Marketplace.from_folder(spark, feed_dir, usd_rate)
    if late_dir:
        backfill_monthly_gmv(
            market, read_csv_feed(spark, late_dir, feeds.ORDERS), warehouse
        )
    else:
        store_monthly_gmv(market, warehouse)


def _run_quarantine(spark: SparkSession, feed_dir: str, warehouse: str) -> None:
    quarantine_orders(read_csv_feed(spark, feed_dir, feeds.ORDERS), warehouse)


def _run_dashboard(
    spark: SparkSession,
    business_dir: str,
    customer_dir: str,
    output_dir: str,
    **sizes: int,
) -> None:
    save_dashboard_extracts(
        spark, business_dir, customer_dir, output_dir, PanelSizes(**sizes)
    )


def _run_query(
    spark: SparkSession,
    name: str,
    feed_dir: str | None = None,
    warehouse: str | None = None,
    output_dir: str | None = None,
) -> None:
    result = (
        run_named_report(spark, warehouse, name)
        if warehouse
        else catalog.QUERIES[name](spark, feed_dir)
    )
    if output_dir:
        save_report(result, output_dir, name)
    else:
        result.show(truncate=False)


def _run_stream(
    spark: SparkSession, name: str, feed_dir: str, target: str, **pace
) -> None:
    start_stream(spark, name, feed_dir, target, TriggerConfig(**pace)).wait()


def _parse_key_value(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    if not (key and value):
        raise argparse.ArgumentTypeError("expected a name, '=' and a value")
    return key, value


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("expected a whole number of at least 1")
    return int(text)
