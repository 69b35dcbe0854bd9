"""Account risk model queries. Each query that needs the model trains it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundsift.models import profiles, risk_findings, splits
from fundsift.models.risk import compute_out_of_fold_scores, fit_risk_model
from fundsift.models.risk_reasons import explain_risk_scores
from fundsift.plans.classifier_run import PAYMENT_SCORES, run_classifier
from fundsift.plans.risk_run import run_risk_scoring
from fundsift.sources.scratch import materialize
from fundsift.sources.tables import read_payments
from fundsift.sources.warehouse import Warehouse


def _score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored_df = fit_risk_model(read_payments(spark, data_dir))
    return scored_df


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sending account's ten features, most frequent payment format and label."""
    encoded_df, _ = profiles.build_encoded_profiles(read_payments(spark, data_dir))
    return encoded_df


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's class and assignment in a random, stratified 80/20 train/test split."""
    labels_df = profiles.get_account_labels(read_payments(spark, data_dir))
    return splits.stratified_split(materialize(labels_df))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account count and balanced training weight for each of the two classes."""
    return splits.compute_class_weights(
        profiles.get_account_labels(read_payments(spark, data_dir))
    )


def account_risk_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sending account's risk score (0 to 100) and risk tier."""
    result = run_risk_scoring(
        read_payments(spark, data_dir), Warehouse.in_scratch(spark)
    )
    return result.scores.select(
        "from_account",
        "total_wires",
        "total_amount",
        "is_fraud",
        "split",
        "risk_score",
        "risk_category",
    )


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by risk tier."""
    return risk_findings.compute_tier_distribution(_score_accounts(spark, data_dir))


def investigation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 accounts with the highest risk scores."""
    return risk_findings.investigation_queue(_score_accounts(spark, data_dir))


def risk_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 on the holdout set."""
    return risk_findings.compute_model_metrics(_score_accounts(spark, data_dir))


def risk_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume and detected fraud on the holdout set at each score threshold."""
    return risk_findings.compute_threshold_curve(_score_accounts(spark, data_dir))


def risk_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the risk model's features by importance."""
    model, _ = fit_risk_model(read_payments(spark, data_dir))
    return risk_findings.get_feature_importances(model)


def risk_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's out-of-fold risk score."""
    scored_df = compute_out_of_fold_scores(read_payments(spark, data_dir))
    return scored_df.select("from_account", "is_fraud", "fold", "risk_score")


def risk_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature score contributions for each HIGH or CRITICAL account."""
    return explain_risk_scores(*fit_risk_model(read_payments(spark, data_dir)))


def laundering_classifier_run(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 12)
) -> DataFrame:
    """Train on payments before ``cutoff``, score all payments, and flag the top 1% after it."""
    output_tables = run_classifier(
        read_payments(spark, data_dir), Warehouse.in_scratch(spark), cutoff
    )
    return output_tables[PAYMENT_SCORES]
