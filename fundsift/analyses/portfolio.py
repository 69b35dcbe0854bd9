"""Payment totals and fraud rates for the whole portfolio, and by day, channel and sender."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    lit,
)

from fundsift.functions.columns import zero_if_null
from fundsift.functions.money import (
    round_to_cents,
    percent,
    rounded_ratio,
    widen_amount,
    total,
)
from fundsift.functions.payments import SENDER, is_conversion, is_labelled, txn_date
from fundsift.operators.stacking import union_by_name
from fundsift.sources.tables import create_single_row_df


def fraud_rate(places: int) -> Column:
    """Return ``confirmed_fraud`` as a percentage of ``total_transactions``."""
    rate = percent("confirmed_fraud", "total_transactions", places)
    return rate.cast("double").alias("fraud_rate_pct")


def fraud_counts() -> list[Column]:
    """Return the two aggregate expressions required by :func:`fraud_rate`."""
    return [
        count("*").alias("total_transactions"),
        F.sum("is_laundering").alias("confirmed_fraud"),
    ]


def load_summary(payments: DataFrame) -> DataFrame:
    """Return a one-row summary to validate a load. Payments not labelled 1 count as legitimate."""
    counts = payments.agg(
        count("*").alias("total"), count_if(is_labelled()).alias("fraud")
    )
    return counts.withColumns(
        {
            "legitimate": col("total") - col("fraud"),
            "fraud_rate_pct": percent("fraud", "total", 2).cast("double"),
        }
    )


def sender_totals(payments: DataFrame) -> DataFrame:
    """Aggregate all payments per sender. ``priced_wires`` counts those with a non-null amount."""
    return payments.groupBy(*SENDER).agg(
        count("*").alias("total_wires"),
        count("amount_paid").alias("priced_wires"),
        total("amount_paid").alias("total_amount"),
        F.max("amount_paid").alias("max_wire"),
        F.sum("is_laundering").alias("fraud_count"),
    )


def summarize_sender_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute portfolio metrics from rows with the :func:`sender_totals` schema."""
    volume = F.sum("total_amount")
    metrics = totals.groupBy(*by).agg(
        zero_if_null(F.sum("total_wires")).alias("total_transactions"),
        F.sum("fraud_count").alias("confirmed_fraud"),
        round_to_cents(volume).alias("total_volume"),
        round_to_cents(rounded_ratio(volume, F.sum("priced_wires"), 2)).alias(
            "avg_transaction"
        ),
        count_distinct("from_account").alias("unique_accounts"),
        count_distinct("from_bank").alias("unique_banks"),
    )
    return metrics.select("*", fraud_rate(3))


def _to_sender_totals_schema(payments: DataFrame) -> DataFrame:
    return payments.select(
        txn_date(),
        *SENDER,
        lit(1).alias("total_wires"),
        isnotnull("amount_paid").cast("int").alias("priced_wires"),
        widen_amount("amount_paid").alias("total_amount"),
        col("is_laundering").alias("fraud_count"),
    )


def portfolio_overview(payments: DataFrame) -> DataFrame:
    """Return one row with payment and fraud counts, volume, and exact sender and bank counts."""
    return summarize_sender_totals(_to_sender_totals_schema(payments))


def daily_overview(payments: DataFrame) -> DataFrame:
    """Compute the portfolio overview per date. Payments with a null timestamp form one group."""
    return summarize_sender_totals(_to_sender_totals_schema(payments), by=["txn_date"])


def format_fraud_rate(payments: DataFrame, places: int = 2) -> DataFrame:
    """Compute the percentage of known laundering payments for each payment format."""
    return (
        payments.groupBy("payment_format")
        .agg(*fraud_counts())
        .select("*", fraud_rate(places))
    )


def fraud_rate_breakdown(payments: DataFrame) -> DataFrame:
    """Compute the fraud rate by format, currency and conversion flag, with all subtotals.

    The ``by_`` flags distinguish subtotals from null dimension values. Payments are pre-aggregated
    so the cube does not expand each one eight times. Empty input still yields a grand total row.
    """
    dimensions = {
        "by_format": "payment_format",
        "by_currency": "payment_currency",
        "by_converted": "converted",
    }
    group_keys = list(dimensions.values())
    count_columns = ["total_transactions", "confirmed_fraud"]
    base_counts = (
        payments.withColumn("converted", is_conversion())
        .groupBy(*group_keys)
        .agg(*fraud_counts())
    )
    placeholder_row = create_single_row_df(
        payments.sparkSession, total_transactions=lit(0)
    )
    subtotals = (
        union_by_name([base_counts, placeholder_row])
        .cube(*group_keys)
        .agg(
            *((grouping(name) == 0).alias(flag) for flag, name in dimensions.items()),
            *(F.sum(name).alias(name) for name in count_columns),
        )
    )
    breakdown = subtotals.filter(
        f"total_transactions > 0 OR NOT ({' OR '.join(dimensions)})"
    )
    return breakdown.select(*dimensions, *group_keys, *count_columns, fraud_rate(3))
