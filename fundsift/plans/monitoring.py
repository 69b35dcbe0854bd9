"""Resumable end-to-end pipeline, from CSV ingestion to the risk report and model scores."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from fundsift.operators.stacking import union_by_name
from fundsift.plans import (
    anomaly_run,
    history_run,
    load,
    report,
    risk_run,
    rule_run,
    wires,
)
from fundsift.sources.csv_files import Delivery, compute_delivery_fingerprint
from fundsift.sources.files import create_marker, list_names
from fundsift.sources.scratch import scratch_scope
from fundsift.sources.warehouse import Warehouse

FINISHED_STAGES = "_finished_stages"

_PaymentsJob = Callable[[DataFrame, Warehouse], object]

logger = logging.getLogger(__name__)


class DeliveryChangedError(RuntimeError):
    """Raised when the warehouse contains stages computed from different input files."""


@dataclass(frozen=True)
class _Stage:
    name: str
    run: Callable[[], object]
    read_output: Callable[[], DataFrame]


def _build_stages(
    delivery: Delivery, warehouse: Warehouse, bank: str, date: str
) -> list[_Stage]:
    read_payments = warehouse.table(load.PAYMENTS).read

    def build_payments_stage(name: str, job: _PaymentsJob, output_table: str) -> _Stage:
        return _Stage(
            name,
            lambda: job(read_payments(), warehouse),
            warehouse.table(output_table).read,
        )

    return [
        _Stage("load", lambda: load.load_delivery(delivery, warehouse), read_payments),
        build_payments_stage("rules", rule_run.run_rules, rule_run.RULE_RESULTS),
        _Stage(
            "messages",
            lambda: wires.round_trip(read_payments(), warehouse, bank, date),
            wires.message_table(wires.round_trip_store(warehouse)).read,
        ),
        build_payments_stage(
            "history", history_run.run_history, history_run.HISTORY_RESULTS
        ),
        build_payments_stage("report", report.write_report, report.REPORT_LINES),
        build_payments_stage(
            "anomalies", anomaly_run.run_anomaly_detection, anomaly_run.ANOMALY_SCORES
        ),
        build_payments_stage("risk", risk_run.run_risk_scoring, risk_run.RISK_SCORES),
    ]


def run_monitoring(
    delivery: Delivery | str, warehouse: Warehouse, bank: str, date: str
) -> DataFrame:
    """Run any incomplete stages and return the output row count of every stage.

    A stage is marked complete only after all its outputs are written; a rerun overwrites them.
    Use a separate warehouse directory for each delivery. ``bank`` and ``date`` are written to
    the headers of the exported batches.
    """
    delivery = Delivery.of(delivery)
    spark = warehouse.spark
    marker_dir = warehouse.path(FINISHED_STAGES)
    fingerprint = compute_delivery_fingerprint(spark, delivery)
    completion_markers = list_names(spark, marker_dir)
    if any(not marker.endswith(f".{fingerprint}") for marker in completion_markers):
        raise DeliveryChangedError(
            f"{warehouse.root} was built from other files than these"
        )

    stage_summaries = []
    for stage_no, stage in enumerate(
        _build_stages(delivery, warehouse, bank, date), start=1
    ):
        marker = f"{stage.name}.{fingerprint}"
        if marker in completion_markers:
            logger.info("stage %d, %s: already finished", stage_no, stage.name)
        else:
            logger.info("stage %d, %s: starting", stage_no, stage.name)
            with scratch_scope(spark):
                stage.run()
            create_marker(spark, f"{marker_dir}/{marker}")
        stage_summaries.append(
            stage.read_output().agg(
                lit(stage_no).alias("stage_no"),
                lit(stage.name).alias("stage"),
                count("*").alias("rows_written"),
            )
        )
    return union_by_name(stage_summaries)
