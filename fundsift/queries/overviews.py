"""Aggregate queries over the full payments dataset."""

from pyspark.sql import DataFrame, SparkSession

from fundsift.analyses import estimates, exchange, flows, portfolio
from fundsift.sources.tables import read_payments, read_table


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of payment volume, participant counts and fraud rate."""
    return portfolio.portfolio_overview(read_payments(spark, data_dir))


def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio overview for each day."""
    return portfolio.daily_overview(read_payments(spark, data_dir))


def format_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of known laundering payments per payment format."""
    return portfolio.format_fraud_rate(read_payments(spark, data_dir))


def fraud_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by payment format, currency and conversion, with all subtotals."""
    return portfolio.fraud_rate_breakdown(read_payments(spark, data_dir))


def currency_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the converted amount, laundering count and median exchange rate per currency pair."""
    return exchange.currency_corridors(read_payments(spark, data_dir))


def bank_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each bank's sent and received volume, counterparty banks and known laundering."""
    accounts = read_table(spark, data_dir, "accounts")
    return flows.bank_exposure(read_payments(spark, data_dir), accounts)


def account_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflow, outflow and net flow per account and currency."""
    return flows.account_flow_balance(read_payments(spark, data_dir))


def fan_in_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an account receives from, or sends to, ten or more counterparties."""
    return flows.fan_in_fan_out(read_payments(spark, data_dir))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders and banks per day, and cumulative distinct senders."""
    return estimates.daily_reach(read_payments(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quantiles per payment format and currency."""
    return estimates.amount_quantiles(read_payments(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find heavy hitters: accounts that send at least 0.5% of all payments."""
    return estimates.heavy_senders(read_payments(spark, data_dir))
