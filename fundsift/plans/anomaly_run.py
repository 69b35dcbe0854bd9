"""Fit the anomaly model, score every payment and write the findings for analyst review."""

import logging
from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from fundsift.models import anomaly_findings
from fundsift.models.anomaly import AnomalyModel, fit_anomaly_model
from fundsift.models.isolation_forest import (
    DEFAULT_ISOLATION_SETTINGS,
    IsolationSettings,
)
from fundsift.session import run_concurrently
from fundsift.sources.scratch import materialize, materialize_counted
from fundsift.sources.warehouse import Warehouse

ANOMALY_MODEL = "anomaly_model"
ANOMALY_SCORES = "anomaly_scores"
ANOMALY_EVALUATION = "anomaly_evaluation"

_SCORE_COLUMNS = (
    "txn_id",
    "from_account",
    "amount_paid",
    "payment_format",
    "is_laundering",
    "anomaly_score",
    "ai_prediction",
    "ai_flag",
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnomalyRun:
    """The fitted model, its stored scores, and the stored findings keyed by table name."""

    model: AnomalyModel
    scores: DataFrame
    findings: dict[str, DataFrame]


def train_anomaly_model(
    payments: DataFrame,
    warehouse: Warehouse,
    settings: IsolationSettings = DEFAULT_ISOLATION_SETTINGS,
) -> AnomalyModel:
    """Fit a model and publish it as the warehouse's latest version, without writing scores."""
    model, _ = fit_anomaly_model(payments, settings, keep=())
    warehouse.folder(ANOMALY_MODEL).publish(model.save)
    return model


def load_anomaly_model(warehouse: Warehouse) -> AnomalyModel:
    """Load the most recently trained model."""
    return AnomalyModel.load(
        warehouse.spark, warehouse.folder(ANOMALY_MODEL).latest_folder()
    )


def run_anomaly_detection(
    payments: DataFrame,
    warehouse: Warehouse,
    settings: IsolationSettings = DEFAULT_ISOLATION_SETTINGS,
) -> AnomalyRun:
    """Fit and publish the model, then write its scores, evaluation and three findings tables.

    The findings are derived from one small aggregate and the small subset of flagged payments.
    """
    model, scored = fit_anomaly_model(
        payments, settings, keep=anomaly_findings.REQUIRED_COLUMNS
    )
    concurrent_steps = (
        partial(materialize, anomaly_findings.count_flags(scored, "payment_format")),
        partial(materialize_counted, anomaly_findings.filter_flagged_payments(scored)),
        partial(warehouse.folder(ANOMALY_MODEL).publish, model.save),
    )
    counts_by_format, (flagged, flagged_count), _ = run_concurrently(
        warehouse.spark, call, concurrent_steps
    )
    top_candidates = (
        flagged if flagged_count >= anomaly_findings.TOP_ANOMALIES else scored
    )
    tables = warehouse.replace_tables(
        {
            ANOMALY_SCORES: scored.select(*_SCORE_COLUMNS),
            ANOMALY_EVALUATION: anomaly_findings.evaluate_anomaly_flags(
                counts_by_format
            ),
            "top_anomalies": anomaly_findings.top_anomalies(top_candidates),
            "anomalies_by_format": anomaly_findings.summarize_flags_by_format(
                counts_by_format
            ),
            "anomalies_caught": anomaly_findings.filter_true_positives(flagged),
        }
    )
    logger.info(
        "anomaly flags against labels: %s", tables[ANOMALY_EVALUATION].first().asDict()
    )
    return AnomalyRun(model, tables.pop(ANOMALY_SCORES), tables)
