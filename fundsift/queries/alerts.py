"""Queries that apply, tune and report on the detection rules."""

from pyspark.sql import DataFrame, SparkSession

from fundsift.analyses import cases, exchange, report_lines, rule_tuning, rules, timing
from fundsift.plans import casework, report, rule_run
from fundsift.sources.tables import read_payments, read_table
from fundsift.sources.warehouse import Warehouse


def _read_payments_and_accounts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_payments(spark, data_dir), read_table(spark, data_dir, "accounts")


def structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with three or more payments between 9,000 and 9,999."""
    return rules.structuring(read_payments(spark, data_dir))


def high_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with more than 50 payments."""
    return rules.high_velocity(read_payments(spark, data_dir))


def currency_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with more than five conversions for the same currency pair."""
    return rules.currency_mismatch(read_payments(spark, data_dir))


def fraud_rule_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 alerts per rule and the fraud rate per payment format in one table."""
    return rule_run.run_rules(
        read_payments(spark, data_dir), Warehouse.in_scratch(spark)
    ).rows


def structuring_within_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sender's third and subsequent just-under-threshold payments in a 24-hour window."""
    return timing.structuring_within(read_payments(spark, data_dir))


def velocity_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak 24-hour window for each sender with more than 50 payments in 24 hours."""
    return timing.velocity_peak(read_payments(spark, data_dir))


def structuring_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with three or more payments worth 9,000 to 9,999 dollars, in any currency."""
    return exchange.structuring_by_value(read_payments(spark, data_dir))


def currency_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each currency's dollar exchange rate from payments, keeping currencies with no rate."""
    return exchange.currency_values(read_payments(spark, data_dir))


def off_market_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conversions that deviate by more than 10% from their currency pair's typical rate."""
    return exchange.off_market_conversions(read_payments(spark, data_dir))


def owner_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owners who structure payments across multiple accounts."""
    return cases.owner_structuring(*_read_payments_and_accounts(spark, data_dir))


def account_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged sender with its triggered rules and account owners."""
    payments, accounts = _read_payments_and_accounts(spark, data_dir)
    return casework.publish_alerts(payments, accounts, Warehouse.in_scratch(spark))


def structuring_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a case file for each structuring alert, with the owner and supporting payments."""
    payments, accounts = _read_payments_and_accounts(spark, data_dir)
    return casework.write_case_files(payments, accounts, Warehouse.in_scratch(spark))


def rule_label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's true and false positives against the laundering labels."""
    return rule_tuning.rule_label_evaluation(read_payments(spark, data_dir))


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's alert volume and true positives at every candidate count threshold."""
    return rule_tuning.rule_threshold_sweep(read_payments(spark, data_dir))


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six-section management report as text and return its data lines."""
    return report.write_report(
        read_payments(spark, data_dir), Warehouse.in_scratch(spark)
    ).lines


def report_alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all alerts as report lines, without the top-five limit."""
    return report_lines.all_alert_lines(read_payments(spark, data_dir))
