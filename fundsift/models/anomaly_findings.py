"""Summaries and evaluation metrics for the anomaly model, from scored payments or flag counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from fundsift.analyses.rules import DEFAULT_LIMITS, RuleLimits, conversion_pair_key
from fundsift.functions.columns import zero_if_null, sum_where
from fundsift.functions.money import percent
from fundsift.functions.payments import (
    CURRENCY_PAIR,
    SENDER,
    is_labelled,
    mismatch_flag,
)
from fundsift.operators.ranking import rank_rows

# Payment columns required by this module, in addition to txn_id and anomaly_score.
REQUIRED_COLUMNS = (
    *SENDER,
    "to_bank",
    "amount_paid",
    *CURRENCY_PAIR,
    "payment_format",
    "is_laundering",
)
TOP_ANOMALIES = 10


def _is_flagged() -> Column:
    return col("anomaly_score") < 0


def filter_flagged_payments(scored_df: DataFrame) -> DataFrame:
    """Return the flagged payments, which all score lower than any unflagged payment."""
    return scored_df.filter(_is_flagged())


def count_flags(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count payments as ``wires``, grouped by ``group_cols``, label and ``flagged``."""
    grouped = scored_df.groupBy(
        *group_cols, "is_laundering", _is_flagged().alias("flagged")
    )
    return grouped.agg(
        count("*").alias("wires"), F.sum("is_laundering").alias("label_sum")
    )


def evaluate_anomaly_flags(flag_counts_df: DataFrame) -> DataFrame:
    """Return one row with the flag rate, confusion matrix, recall and precision.

    Recall and precision are null if there are no positive labels. Otherwise, precision is 0 if
    nothing is flagged.
    """

    def count_where(condition: Column) -> Column:
        return sum_where(condition, "wires")

    flagged = col("flagged")
    positive = is_labelled()
    negative = col("is_laundering") == 0
    num_total = zero_if_null(F.sum("wires"))
    num_positive = count_where(positive)
    num_flagged = count_where(flagged)
    tp = count_where(flagged & positive)
    fp = count_where(flagged & negative)
    precision = when(num_positive > 0, zero_if_null(percent(tp, tp + fp, 1)))
    return flag_counts_df.agg(
        num_total.alias("total"),
        zero_if_null(F.sum("label_sum")).alias("known_fraud"),
        num_positive.alias("positives"),
        count_where(negative).alias("negatives"),
        num_flagged.alias("ai_flagged"),
        percent(num_flagged, num_total, 2).cast("double").alias("flag_rate_pct"),
        tp.alias("tp"),
        fp.alias("fp"),
        count_where(~flagged & negative).alias("tn"),
        count_where(~flagged & positive).alias("fn"),
        percent(tp, num_positive, 1).cast("double").alias("recall_pct"),
        precision.cast("double").alias("precision_pct"),
    )


def top_anomalies(scored_df: DataFrame, top_n: int = TOP_ANOMALIES) -> DataFrame:
    """Return the ``top_n`` most anomalous payments, breaking ties by arrival order."""
    return rank_rows(scored_df, ["anomaly_score", "txn_id"], top_n).select(
        "position",
        "txn_id",
        *SENDER,
        "to_bank",
        "amount_paid",
        "payment_format",
        mismatch_flag().alias("currency_mismatch"),
        "anomaly_score",
        "is_laundering",
    )


def summarize_flags_by_format(flag_counts_df: DataFrame) -> DataFrame:
    """Count payments, flags and flagged laundering cases per non-null format that has flags."""
    return (
        flag_counts_df.filter("payment_format IS NOT NULL")
        .groupBy("payment_format")
        .agg(
            F.sum("wires").alias("total_transactions"),
            sum_where(col("flagged"), "wires").alias("ai_flagged"),
            sum_where(col("flagged"), "label_sum").alias("actual_fraud"),
        )
        .filter("ai_flagged > 0")
    )


def filter_true_positives(scored_df: DataFrame) -> DataFrame:
    """Return the known laundering payments that were flagged."""
    return scored_df.filter(_is_flagged() & is_labelled()).select(
        "txn_id", *SENDER, "amount_paid", "payment_format", "anomaly_score"
    )


def compute_rule_agreement(
    scored_df: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compare labels with model flags for the payments covered by each rule's alerts.

    Payments that match no rule are reported under ``none``. Matching depends on sender totals.
    To avoid joining those back to the payments, counts are rolled up with separate subtotals for
    the rules that could still match.
    """
    count_conditions = {
        "wires": lit(True),
        "fraud_wires": is_labelled(),
        "ai_flagged": _is_flagged(),
        "fraud_flagged": is_labelled() & _is_flagged(),
    }
    in_band = limits.in_band()
    is_layering = isnotnull("pair") & limits.is_layering("all_wires")
    is_structuring = limits.is_structuring("band_wires")
    is_high_velocity = limits.is_high_velocity("all_wires")
    pair_aggs, sender_aggs = [], []
    rule_aggs = {"structuring": [], "velocity": [], "currency_mismatch": [], "none": []}
    for name, condition in count_conditions.items():
        total_count = col(f"all_{name}")
        band_count = col(f"band_{name}")
        pair_aggs += [
            count_if(condition).alias(f"all_{name}"),
            count_if(condition & in_band).alias(f"band_{name}"),
        ]
        sender_aggs += [
            F.sum(total_count).alias(f"all_{name}"),
            F.sum(band_count).alias(f"band_{name}"),
            sum_where(~is_layering, total_count).alias(f"unlayered_{name}"),
            sum_where(~is_layering, band_count).alias(f"unlayered_band_{name}"),
        ]
        unlayered_count = col(f"unlayered_{name}")
        unmatched_count = unlayered_count - when(
            is_structuring, col(f"unlayered_band_{name}")
        ).otherwise(0)
        rule_aggs["structuring"].append(
            sum_where(is_structuring, band_count).alias(name)
        )
        rule_aggs["velocity"].append(
            sum_where(is_high_velocity, total_count).alias(name)
        )
        rule_aggs["currency_mismatch"].append(
            zero_if_null(F.sum(total_count - unlayered_count)).alias(name)
        )
        rule_aggs["none"].append(
            sum_where(~is_high_velocity, unmatched_count).alias(name)
        )

    rule_structs = (
        struct(lit(rule).alias("rule"), *aggs) for rule, aggs in rule_aggs.items()
    )
    return (
        scored_df.groupBy(*SENDER, conversion_pair_key())
        .agg(*pair_aggs)
        .groupBy(*SENDER)
        .agg(*sender_aggs)
        .agg(array(*rule_structs).alias("rules"))
        .select(inline("rules"))
    )
