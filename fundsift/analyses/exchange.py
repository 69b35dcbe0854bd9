"""Exchange rate analyses. Rates are derived from the payments because there is no rate table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from fundsift.analyses.rules import DEFAULT_LIMITS, RuleLimits
from fundsift.functions.money import AMOUNT_TYPE, ratio, total
from fundsift.functions.payments import (
    CURRENCY_PAIR,
    SENDER,
    is_conversion,
    is_labelled,
)
from fundsift.operators.ranking import compute_group_quantile
from fundsift.operators.skew import join_lookup
from fundsift.sources.scratch import materialize, materialize_counted
from fundsift.sources.tables import create_single_row_df

# The currency in which the reporting threshold is set.
REPORTING_CURRENCY = "US Dollar"

_AMOUNT_COLUMNS = ("amount_paid", "amount_received")


def _get_conversions(payments: DataFrame, *columns: str) -> DataFrame:
    """Materialize the small set of conversions, with a ``rate`` where both amounts are positive."""
    has_positive_amounts = expr("amount_paid > 0 AND amount_received > 0")
    rate = when(has_positive_amounts, ratio("amount_received", "amount_paid")).alias(
        "rate"
    )
    conversions = payments.filter(is_conversion())
    return materialize(conversions.select("txn_id", *CURRENCY_PAIR, rate, *columns))


def _compute_median_rates(conversions: DataFrame) -> DataFrame:
    """Compute the exact median rate (amount received per unit paid) for each currency pair."""
    medians = compute_group_quantile(conversions, CURRENCY_PAIR, "rate", "txn_id", 0.5)
    return medians.withColumnRenamed("rate", "median_rate")


def currency_corridors(payments: DataFrame) -> DataFrame:
    """Compute conversion volume, known laundering count and median rate per currency pair."""
    conversions = _get_conversions(
        payments, "from_account", *_AMOUNT_COLUMNS, "is_laundering"
    )
    return (
        conversions.groupBy(*CURRENCY_PAIR)
        .agg(
            count("*").alias("conversions"),
            count_if(is_labelled()).alias("fraud_count"),
            count_distinct("from_account").alias("senders"),
            total("amount_paid").alias("total_paid"),
            total("amount_received").alias("total_received"),
        )
        .join(_compute_median_rates(conversions), list(CURRENCY_PAIR), "left")
    )


def off_market_conversions(payments: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Find conversions whose rate deviates from the currency pair's median by over ``tolerance``.

    A mispriced conversion transfers value to the counterparty without an explicit payment.
    ``excess`` is the amount received minus the amount expected at the median rate.
    """
    conversions = _get_conversions(payments, *SENDER, "to_account", *_AMOUNT_COLUMNS)
    with_median = join_lookup(
        conversions,
        _compute_median_rates(conversions),
        CURRENCY_PAIR,
        ["txn_id"],
        "inner",
    )
    deviation = col("rate") / col("median_rate") - 1
    return with_median.filter(F.abs(deviation) > tolerance).selectExpr(
        "txn_id",
        *SENDER,
        "to_account",
        *CURRENCY_PAIR,
        "rate",
        "median_rate",
        "amount_received - amount_paid * median_rate AS excess",
    )


def _compute_unit_values(payments: DataFrame, currency: str) -> DataFrame:
    """Compute the ``unit_value`` in ``currency`` of each reachable ``payment_currency``.

    A breadth-first search finds the conversion path with the fewest ``steps``. Ties prefer a direct
    (sell) rate over an inverted (buy) rate, then the rate based on the most conversions.
    """
    conversions = _get_conversions(payments)
    pair_counts = conversions.groupBy(*CURRENCY_PAIR).agg(
        count("rate").alias("conversions")
    )
    bidirectional_expr = """stack(2,
        payment_currency, receiving_currency, median_rate, false,
        receiving_currency, payment_currency, 1 / median_rate, true
    ) AS (sold, via, rate, inverse)"""
    rates = _compute_median_rates(conversions).join(pair_counts, list(CURRENCY_PAIR))
    quotes = materialize(rates.selectExpr(bidirectional_expr, "conversions"))
    best_value_expr = "min(struct(inverse, -conversions, via, rate * unit_value AS value)).value AS unit_value"
    seed_row = {
        "payment_currency": lit(currency),
        "unit_value": lit(1.0),
        "steps": lit(0),
    }
    unit_values = frontier = create_single_row_df(payments.sparkSession, **seed_row)
    while True:
        frontier, frontier_size = materialize_counted(
            quotes.join(
                unit_values.selectExpr("payment_currency AS sold"), "sold", "left_anti"
            )
            .join(frontier.withColumnRenamed("payment_currency", "via"), "via")
            .groupBy(col("sold").alias("payment_currency"))
            .agg(expr(best_value_expr), expr("min(steps) + 1 AS steps"))
        )
        if not frontier_size:
            return unit_values
        unit_values = unit_values.unionByName(frontier)


def currency_values(
    payments: DataFrame, currency: str = REPORTING_CURRENCY
) -> DataFrame:
    """Return each currency's payment count and unit value in ``currency`` (null if unknown)."""
    wire_counts = payments.groupBy("payment_currency").agg(count("*").alias("wires"))
    return wire_counts.join(
        _compute_unit_values(payments, currency), "payment_currency", "left"
    )


def structuring_by_value(
    payments: DataFrame,
    currency: str = REPORTING_CURRENCY,
    limits: RuleLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Apply the structuring rule to amounts converted to ``currency`` at median rates.

    The base rule treats 9,500 yen as just under the threshold and misses foreign amounts that are
    in the band after conversion. ``foreign_wires`` counts in-band payments that needed conversion.
    ``unvalued_wires`` counts the sender's payments with no unit value in :func:`currency_values`.
    """
    is_foreign = col("steps") > 0
    in_band = limits.in_band()
    unit_values = _compute_unit_values(payments, currency)
    converted = F.round(col("amount_paid") * col("unit_value"), 2).try_cast(AMOUNT_TYPE)
    return (
        join_lookup(payments, unit_values, ["payment_currency"], ["txn_id"])
        .withColumn(
            "amount_paid", when(~is_foreign, col("amount_paid")).otherwise(converted)
        )
        .filter(in_band | isnull("unit_value"))
        .groupBy(*SENDER)
        .agg(
            count_if(in_band).alias("wire_count"),
            count_if(is_foreign).alias("foreign_wires"),
            total("amount_paid").alias("total_value"),
            count_if(isnull("unit_value")).alias("unvalued_wires"),
        )
        .filter(limits.is_structuring("wire_count"))
    )
