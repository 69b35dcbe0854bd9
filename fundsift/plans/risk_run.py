"""Train the risk model and score all accounts, or score a new delivery with the saved model."""

import logging
from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from fundsift.models import risk_findings
from fundsift.models.profiles import build_profiles, with_format_code
from fundsift.models.risk import (
    DEFAULT_RISK_SETTINGS,
    RiskModel,
    RiskSettings,
    fit_risk_model,
)
from fundsift.plans.load import receive_delivery
from fundsift.session import run_concurrently
from fundsift.sources.csv_files import Delivery
from fundsift.sources.warehouse import Warehouse

RISK_MODEL = "risk_model"
RISK_SCORES = "risk_scores"
RISK_DISTRIBUTION = "risk_distribution"
RISK_METRICS = "risk_model_metrics"
DELIVERY_SCORES = "delivery_risk_scores"
DELIVERY_REJECTS = "delivery_rejected_lines"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RiskRun:
    """The trained model, scored account profiles, and findings keyed by output table name."""

    model: RiskModel
    scores: DataFrame
    findings: dict[str, DataFrame]


def train_risk_model(
    payments: DataFrame,
    warehouse: Warehouse,
    settings: RiskSettings = DEFAULT_RISK_SETTINGS,
) -> tuple[RiskModel, DataFrame]:
    """Fit the risk model, then save and return it along with the scored account profiles."""
    model, scored_df = fit_risk_model(payments, settings)
    write_jobs = (
        partial(warehouse.folder(RISK_MODEL).publish, model.save),
        partial(warehouse.table(RISK_SCORES).replace, scored_df),
    )
    _, stored_scores_df = run_concurrently(warehouse.spark, call, write_jobs)
    return model, stored_scores_df


def load_risk_model(warehouse: Warehouse) -> RiskModel:
    """Load the most recently trained risk model."""
    return RiskModel.load(warehouse.spark, warehouse.folder(RISK_MODEL).latest_folder())


def run_risk_scoring(
    payments: DataFrame,
    warehouse: Warehouse,
    settings: RiskSettings = DEFAULT_RISK_SETTINGS,
) -> RiskRun:
    """Train and save the risk model, and write its account scores and findings.

    Findings are the tier distribution, investigation queue, holdout metrics and feature
    importances.
    """
    model, scores_df = train_risk_model(payments, warehouse, settings)
    findings = warehouse.replace_tables(
        {
            RISK_DISTRIBUTION: risk_findings.compute_tier_distribution(scores_df),
            "investigation_queue": risk_findings.investigation_queue(scores_df),
            RISK_METRICS: risk_findings.compute_model_metrics(scores_df),
            "risk_feature_importance": risk_findings.get_feature_importances(model),
        }
    )
    tier_counts_df = findings[RISK_DISTRIBUTION].select(
        "risk_category", "account_count"
    )
    fraud_metrics = findings[RISK_METRICS].filter("measure = 'Fraud'").first()
    logger.info("accounts per tier: %s", dict(tier_counts_df.collect()))
    logger.info("on held-out accounts: %s", fraud_metrics.asDict())
    return RiskRun(model, scores_df, findings)


def rescore_delivery(delivery: Delivery | str, warehouse: Warehouse) -> DataFrame:
    """Score the senders in a new CSV delivery with the saved model, without retraining.

    Profiles are built from the new files only. For previously scored accounts, ``seen_before``
    is true and ``previous_score`` holds the stored score.
    """
    model = load_risk_model(warehouse)
    valid_df, _ = receive_delivery(delivery, warehouse, DELIVERY_REJECTS)
    scored_df = model.score(with_format_code(build_profiles(valid_df), model.codes))
    stored_scores_df = warehouse.table(RISK_SCORES).read()
    previous_scores_df = stored_scores_df.selectExpr(
        "from_account", "risk_score AS previous_score"
    )
    comparison_df = scored_df.join(previous_scores_df, "from_account", "left").select(
        "from_account",
        "total_wires",
        "total_amount",
        isnotnull("previous_score").alias("seen_before"),
        "previous_score",
        "risk_score",
        "risk_category",
    )
    return warehouse.table(DELIVERY_SCORES).replace(comparison_df)
