"""Run the full pipeline from CSV feeds to saved reports, resuming after an interruption.

Phases share data only through stored tables. Each has a marker file, which is cleared when the
phase starts and receives a completion record (receipt) when it ends. The receipt identifies the
run, the load that the phase used and its settings, so a phase is skipped only if rerunning it
would change nothing.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.concurrency import run_concurrently
from marketmill.functions.numbers import DEFAULT_USD_RATE
from marketmill.jobs import business_reports, customer_reports, forecast_reports
from marketmill.jobs.warehouse import TABLES, load_warehouse
from marketmill.operators.rows import union_all
from marketmill.sources import files
from marketmill.sources.reports import FORECASTS, read_forecasts
from marketmill.sources.tables import read_table

logger = logging.getLogger(__name__)

LOAD = "load"
REPORT_PHASES = {
    "business": (business_reports.save_business_reports, business_reports.REPORTS),
    "customers": (customer_reports.save_customer_reports, customer_reports.REPORTS),
    "forecast": (forecast_reports.save_forecast_reports, forecast_reports.REPORTS),
}
PHASES = (LOAD, *REPORT_PHASES)


def full_refresh(
    spark: SparkSession,
    feed_dir: str,
    warehouse: str,
    reports_dir: str,
    run_id: str,
    phases: Sequence[str] = PHASES,
    usd_rate: float = DEFAULT_USD_RATE,
    file_names: Mapping[str, str] | None = None,
) -> list[str]:
    """Run the `phases` not yet completed for `run_id`, and return their names.

    Reuse a `run_id` to resume, and use a new one, such as the date, for new feeds. Each report
    phase writes to a subdirectory of `reports_dir` named after the phase.
    """
    unknown_phases = sorted(set(phases) - set(PHASES))
    if unknown_phases:
        raise ValueError(f"Unknown phases {unknown_phases}; choose from {list(PHASES)}")
    load_marker = _marker_path(warehouse, LOAD)
    load_params = json.dumps(
        [run_id, str(feed_dir), usd_rate, file_names], sort_keys=True
    )
    completed_phases = []
    if LOAD in phases and not (files.read_marker(spark, load_marker) or "").startswith(
        load_params
    ):
        run_load = partial(
            load_warehouse, spark, feed_dir, warehouse, usd_rate, file_names
        )
        _run_phase(spark, load_marker, f"{load_params} {uuid.uuid4()}", run_load)
        completed_phases.append(LOAD)

    load_receipt = files.read_marker(spark, load_marker)
    if not load_receipt:
        raise RuntimeError(
            f"No load has finished in {warehouse}; run the {LOAD!r} phase first"
        )
    receipt = f"{json.dumps(run_id)} after {load_receipt}"
    report_tasks = {}
    for phase, (job, _) in REPORT_PHASES.items():
        marker = _marker_path(reports_dir, phase)
        if phase in phases and files.read_marker(spark, marker) != receipt:
            run_job = partial(
                job, spark, warehouse, files.child_path(reports_dir, phase)
            )
            report_tasks[phase] = partial(_run_phase, spark, marker, receipt, run_job)
    run_concurrently(spark, report_tasks.values())
    return [*completed_phases, *report_tasks]


def refresh_outputs(spark: SparkSession, warehouse: str, reports_dir: str) -> DataFrame:
    """Read back each stored output of a refresh and return `(phase, output_name, row_count)`."""
    tables = run_concurrently(
        spark, (partial(read_table, spark, warehouse, name) for name in TABLES)
    )
    outputs = {(LOAD, name): df for name, df in zip(TABLES, tables)}
    for phase, (_, reports) in REPORT_PHASES.items():
        for report in reports:
            outputs[phase, report.name] = report.read(
                spark, files.child_path(reports_dir, phase)
            )
    outputs["forecast", FORECASTS] = read_forecasts(
        spark, files.child_path(reports_dir, "forecast")
    )
    return union_all(
        df.agg(
            F.lit(phase).alias("phase"),
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
        )
        for (phase, name), df in outputs.items()
    )


def _marker_path(folder: str, phase: str) -> str:
    return files.child_path(folder, f"_{phase}.receipt")


def _run_phase(
    spark: SparkSession, marker: str, receipt: str, work: Callable[[], None]
) -> None:
    files.write_marker(spark, marker)
    work()
    files.write_marker(spark, marker, receipt)
    logger.info("Finished and recorded in %s", marker)
