"""Queries over each account's payment history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundsift.analyses import history, timing
from fundsift.plans.history_run import run_history
from fundsift.sources.tables import read_payments
from fundsift.sources.warehouse import Warehouse


def _read_known_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_labelled_payments(read_payments(spark, data_dir))


def account_history_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the account history job and return its results for known laundering payments.

    Results include amount ranks, running totals, spikes, next wires and account ranks.
    """
    return run_history(read_payments(spark, data_dir), Warehouse.in_scratch(spark)).rows


def rank_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's known laundering payments by descending amount."""
    return history.rank_by_amount(_read_known_cases(spark, data_dir))


def rank_all_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's payments by descending amount, regardless of label."""
    return history.rank_by_amount(read_payments(spark, data_dir))


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of known laundering payments sent by each account."""
    return history.running_total(_read_known_cases(spark, data_dir))


def running_total_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of all payments sent by each account."""
    return history.running_total(read_payments(spark, data_dir))


def amount_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known laundering payments that exceed five times the account's previous payment."""
    spikes_df = history.amount_spikes(read_payments(spark, data_dir))
    return spikes_df.withColumn(
        "pct_of_previous", col("pct_of_previous").cast("double")
    )


def next_labelled_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each known laundering payment with the next one from the same account."""
    return history.next_wire(_read_known_cases(spark, data_dir))


def account_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all senders of known laundering payments by their number of such payments."""
    return history.account_risk_rank(read_payments(spark, data_dir))


def payment_history_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its account's outgoing activity over the preceding week."""
    return timing.payment_history_context(read_payments(spark, data_dir))


def dormant_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts' largest-to-date payments of 10,000 or more after two weeks of inactivity."""
    return timing.dormant_reactivations(read_payments(spark, data_dir))


def dispersal_after_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the speed and size of the receiver's outflows after each known laundering payment."""
    return timing.dispersal_after_fraud(read_payments(spark, data_dir))


def pass_through_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that forward nearly all of a recent incoming payment, a money mule pattern."""
    return timing.pass_through_payments(read_payments(spark, data_dir))
