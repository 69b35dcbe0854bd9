"""Data quality queries for incoming deliveries and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from fundsift.analyses import cases, portfolio, quality
from fundsift.models.drift import compute_payment_drift
from fundsift.plans.adhoc import run_sql
from fundsift.sources import csv_files
from fundsift.sources.tables import read_payments, read_table

CHANNEL_COMPARISON_SQL = """
    WITH paid AS (
        SELECT payment_format, count(*) AS entries, sum(is_laundering) AS fraud
        FROM payments GROUP BY payment_format
    ), announced AS (
        SELECT payment_format, count(*) AS entries, sum(is_laundering) AS fraud
        FROM stored_wires GROUP BY payment_format
    )
    SELECT coalesce(paid.payment_format, announced.payment_format) AS payment_format,
           coalesce(paid.entries, 0) AS payment_count,
           paid.fraud AS payment_fraud,
           coalesce(announced.entries, 0) AS message_count,
           announced.fraud AS message_fraud
    FROM paid FULL JOIN announced ON paid.payment_format <=> announced.payment_format
"""


def payment_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected CSV lines with their rejection reasons, so the provider can correct them."""
    lines_df = read_table(spark, data_dir, "payment_lines")
    return csv_files.rejected_lines(csv_files.parse_archived_records(lines_df))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure currency, format and amount drift between a new delivery and the stored payments."""
    parsed_df = csv_files.parse_archived_records(
        read_table(spark, data_dir, "payment_lines")
    )
    return compute_payment_drift(
        read_payments(spark, data_dir), csv_files.filter_valid_records(parsed_df)
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, fraudulent and legitimate payment counts, and the fraud rate."""
    return portfolio.load_summary(read_payments(spark, data_dir))


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five payments in arrival order."""
    return quality.first_rows(read_payments(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored payments by label."""
    return quality.label_distribution(read_payments(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and skew for each column of the payments table."""
    return quality.column_profile(read_payments(spark, data_dir))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments, which inflate count-based alerts."""
    return quality.duplicate_payments(read_payments(spark, data_dir))


def unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that appear in payments but are missing from the accounts table."""
    accounts = read_table(spark, data_dir, "accounts")
    return cases.unknown_accounts(read_payments(spark, data_dir), accounts)


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = CHANNEL_COMPARISON_SQL
) -> DataFrame:
    """Run SQL against ``payments`` and ``stored_wires``. By default, compare them by format."""
    tables = {
        name: read_table(spark, data_dir, name) for name in ("payments", "stored_wires")
    }
    return run_sql(spark, statement, tables).rows
