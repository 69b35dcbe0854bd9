"""Anomaly detection queries. Each query that needs the model fits it on all payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundsift.models import anomaly_findings, codes, payment_features
from fundsift.models.anomaly import fit_anomaly_model
from fundsift.plans import anomaly_run
from fundsift.sources.tables import read_payments
from fundsift.sources.warehouse import Warehouse


def _score_payments(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = anomaly_findings.REQUIRED_COLUMNS,
) -> DataFrame:
    _, scored_df = fit_anomaly_model(read_payments(spark, data_dir), keep=keep)
    return scored_df


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's numeric encodings for currencies and payment formats."""
    return codes.build_category_codes(
        read_payments(spark, data_dir), payment_features.CATEGORICAL_COLUMNS
    )


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten model features for each payment."""
    return payment_features.build_transaction_features(read_payments(spark, data_dir))


def anomaly_detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all payments and flag the most anomalous 1%."""
    payments = read_payments(spark, data_dir)
    return anomaly_run.run_anomaly_detection(
        payments, Warehouse.in_scratch(spark)
    ).scores


def anomaly_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the anomaly model, then return its forest nodes."""
    warehouse = Warehouse.in_scratch(spark)
    anomaly_run.train_anomaly_model(read_payments(spark, data_dir), warehouse)
    return anomaly_run.load_anomaly_model(warehouse).forest.nodes


def anomaly_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flag rate, confusion matrix counts, recall and precision."""
    scored_df = _score_payments(spark, data_dir, keep=["is_laundering"])
    return anomaly_findings.evaluate_anomaly_flags(
        anomaly_findings.count_flags(scored_df)
    )


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most anomalous payments."""
    return anomaly_findings.top_anomalies(_score_payments(spark, data_dir))


def anomalies_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged payments and true positives per payment format."""
    scored_df = _score_payments(
        spark, data_dir, keep=["payment_format", "is_laundering"]
    )
    return anomaly_findings.summarize_flags_by_format(
        anomaly_findings.count_flags(scored_df, "payment_format")
    )


def anomalies_caught(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known laundering payments flagged by the unsupervised model."""
    return anomaly_findings.filter_true_positives(_score_payments(spark, data_dir))


def anomaly_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the model's overlap with each rule and its additional detections."""
    return anomaly_findings.compute_rule_agreement(_score_payments(spark, data_dir))
