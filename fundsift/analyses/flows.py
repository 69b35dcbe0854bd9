"""Incoming and outgoing payment flows, aggregated by account and by bank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    nullif,
    when,
)

from fundsift.functions.columns import most_frequent, sum_where
from fundsift.functions.money import widen_amount
from fundsift.functions.payments import (
    CURRENCY_PAIR,
    is_labelled,
    is_transfer,
    txn_date,
)


def explode_sides(df: DataFrame, **column_pairs: tuple[str, str]) -> DataFrame:
    """Explode each row into a sender row and a receiver row in one scan, flagged by ``outgoing``.

    Each keyword adds a column that takes its value from a (sender, receiver) pair of columns.
    """
    side_columns = {
        name: when(col("outgoing"), col(sender_column)).otherwise(col(receiver_column))
        for name, (sender_column, receiver_column) in column_pairs.items()
    }
    return df.withColumn("outgoing", expr("explode(array(true, false))")).withColumns(
        side_columns
    )


def explode_payment_sides(payments: DataFrame) -> DataFrame:
    """Explode each payment into one row for the sender and one for the receiver."""
    return explode_sides(
        payments,
        account_number=("from_account", "to_account"),
        bank_id=("from_bank", "to_bank"),
        currency=CURRENCY_PAIR,
        amount=("amount_paid", "amount_received"),
    )


def account_flow_balance(payments: DataFrame) -> DataFrame:
    """Compute inflow, outflow and net amount per account, bank and currency."""
    outgoing = col("outgoing")
    return (
        explode_payment_sides(payments)
        .dropna(subset="account_number")
        .groupBy("account_number", "bank_id", "currency")
        .agg(
            count_if(outgoing).alias("wires_out"),
            count_if(~outgoing).alias("wires_in"),
            sum_where(outgoing, widen_amount("amount")).alias("amount_out"),
            sum_where(~outgoing, widen_amount("amount")).alias("amount_in"),
        )
        .withColumn("net_amount", col("amount_in") - col("amount_out"))
    )


def fan_in_fan_out(payments: DataFrame, min_counterparties: int = 10) -> DataFrame:
    """Find days on which an account has at least ``min_counterparties`` payers or payees."""
    daily_pairs = (
        payments.filter(is_transfer() & isnotnull("txn_time"))
        .groupBy(txn_date(), "from_account", "to_account")
        .agg(count("*").alias("wires"))
    )
    outgoing = col("outgoing")
    is_fan_in = col("payers") >= min_counterparties
    is_fan_out = col("payees") >= min_counterparties
    pattern = (
        when(is_fan_in & is_fan_out, "both")
        .when(is_fan_in, "fan_in")
        .otherwise("fan_out")
    )
    return (
        explode_sides(daily_pairs, account_number=("from_account", "to_account"))
        .groupBy("account_number", "txn_date")
        .agg(
            count_if(~outgoing).alias("payers"),
            count_if(outgoing).alias("payees"),
            sum_where(~outgoing, "wires").alias("wires_in"),
            sum_where(outgoing, "wires").alias("wires_out"),
        )
        .filter(is_fan_in | is_fan_out)
        .withColumn("pattern", pattern)
    )


def bank_exposure(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count payments, known laundering payments and counterparty banks for each bank.

    ``bank_name`` is the bank's most frequent name in ``accounts``.
    """
    bank_pairs = payments.groupBy("from_bank", "to_bank").agg(
        count("*").alias("wires"), count_if(is_labelled()).alias("fraud")
    )
    outgoing = col("outgoing")
    counterparty_bank = nullif(col("partner"), col("bank_id"))
    bank_stats = (
        explode_sides(
            bank_pairs,
            bank_id=("from_bank", "to_bank"),
            partner=("to_bank", "from_bank"),
        )
        .dropna(subset="bank_id")
        .groupBy("bank_id")
        .agg(
            sum_where(outgoing, "wires").alias("sent"),
            sum_where(~outgoing, "wires").alias("received"),
            sum_where(outgoing, "fraud").alias("fraud_sent"),
            sum_where(~outgoing, "fraud").alias("fraud_received"),
            count_distinct(counterparty_bank).alias("partner_banks"),
        )
    )
    bank_names = (
        accounts.groupBy("bank_id", "bank_name")
        .count()
        .groupBy("bank_id")
        .agg(most_frequent("bank_name", "count").alias("bank_name"))
    )
    metric_columns = bank_stats.columns[1:]
    return bank_stats.join(bank_names, "bank_id", "left").select(
        "bank_id", "bank_name", *metric_columns
    )
