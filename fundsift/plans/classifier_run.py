"""Train on labels before a cutoff, score every payment and evaluate the flags after the cutoff."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from fundsift.models import payment_classifier
from fundsift.models.payment_classifier import (
    DEFAULT_CLASSIFIER_SETTINGS,
    ClassifierSettings,
)
from fundsift.sources.warehouse import Warehouse

PAYMENT_SCORES = "payment_scores"
FLAG_EVALUATION = "payment_flag_evaluation"

logger = logging.getLogger(__name__)


def run_classifier(
    payments: DataFrame,
    warehouse: Warehouse,
    cutoff: datetime,
    settings: ClassifierSettings = DEFAULT_CLASSIFIER_SETTINGS,
) -> dict[str, DataFrame]:
    """Write the scores and evaluation metrics, and return both keyed by table name."""
    classified = payment_classifier.classify_payments(payments, cutoff, settings)
    scores = warehouse.table(PAYMENT_SCORES).replace(classified)
    metrics = payment_classifier.evaluate_classifier_flags(scores)
    evaluation = warehouse.table(FLAG_EVALUATION).replace(metrics)
    logger.info("flags on payments from %s on: %s", cutoff, evaluation.first().asDict())
    return {PAYMENT_SCORES: scores, FLAG_EVALUATION: evaluation}
