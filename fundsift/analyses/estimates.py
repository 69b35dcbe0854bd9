"""Low-cost approximate aggregates from mergeable sketches, for when exact results are not needed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from fundsift.functions.money import AMOUNT_TYPE
from fundsift.functions.payments import txn_date
from fundsift.operators.skew import join_null_safe

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Below this magnitude, a double can distinguish all amounts with six decimal places.
_MAX_EXACT_DOUBLE_AMOUNT = 10**9

# A frequent-items sketch of this size has a count error below 0.022% of its input rows.
_MAX_TRACKED_SENDERS = 12_000
_SKETCH_GROUPS = 256


def _distinct_sketch(column: str) -> Column:
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_LG_CONFIG_K)


def daily_reach(payments: DataFrame) -> DataFrame:
    """Estimate distinct senders, distinct sending banks and cumulative distinct senders per date.

    The cumulative count merges one sketch per calendar day to avoid rescanning payments.
    """
    daily_sketches = (
        payments.dropna(subset="txn_time")
        .groupBy(txn_date())
        .agg(
            count("*").alias("total_transactions"),
            _distinct_sketch("from_account").alias("sender_sketch"),
            _distinct_sketch("from_bank").alias("bank_sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sender_sketch").over(Window.orderBy("txn_date"))
    return daily_sketches.select(
        "txn_date",
        "total_transactions",
        hll_sketch_estimate("sender_sketch").alias("senders"),
        hll_sketch_estimate("bank_sketch").alias("banks"),
        hll_sketch_estimate(cumulative_sketch).alias("senders_to_date"),
    )


def amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per format and currency.

    Each estimate is an actual payment amount. The sketch stores doubles, so estimates large enough
    to lose precision are joined back to the few large amounts to recover an exact value.
    """
    group_keys = ["payment_format", "payment_currency"]
    amount = col("amount_paid")
    with_amount = payments.dropna(subset="amount_paid").withColumn(
        "estimate", amount.cast("double")
    )
    percentiles = percentile_approx(
        "estimate", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    stats = with_amount.groupBy(*group_keys).agg(
        count("*").alias("wires"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        percentiles.alias("estimates"),
    )
    exact_columns = stats.columns[:-1]
    estimates = stats.select(
        *exact_columns, posexplode("estimates").alias("nth", "estimate")
    )
    large_amounts = (
        with_amount.filter(
            ~amount.between(-_MAX_EXACT_DOUBLE_AMOUNT, _MAX_EXACT_DOUBLE_AMOUNT)
        )
        .groupBy(*group_keys, "estimate")
        .agg(F.min(amount).alias("huge"))
    )
    exact_amount = coalesce("huge", col("estimate").try_cast(AMOUNT_TYPE))
    return (
        join_null_safe(estimates, large_amounts, [*group_keys, "estimate"], "left")
        .groupBy(*exact_columns)
        .agg(
            *(
                F.max(when(col("nth") == i, exact_amount)).alias(q)
                for i, q in enumerate(_QUANTILES)
            )
        )
    )


def heavy_senders(payments: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find accounts that send at least ``min_share`` of all payments, with estimated counts.

    There are no false negatives, and false positives fall short by less than 0.1% of all payments.
    Partition sketches are merged in groups and their estimates summed, so no task merges them all.
    """
    top_k_expr = (
        f"approx_top_k(from_account, {_MAX_TRACKED_SENDERS}, {_MAX_TRACKED_SENDERS})"
    )
    top_k_by_group = (
        payments.dropna(subset="from_account")
        .select("from_account", (spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .groupBy("group")
        .agg(expr(top_k_expr).alias("items"))
    )
    total_wires = payments.agg(count("from_account")).first()[0]
    return (
        top_k_by_group.select(inline("items"))
        .groupBy(col("item").alias("from_account"))
        .agg(F.sum("count").alias("estimated_wires"))
        .filter(col("estimated_wires") >= (min_share - 0.0005) * total_wires)
        .withColumn("all_wires", lit(total_wires).cast("bigint"))
    )
