"""Evaluate the rules against laundering labels, at current and alternative thresholds."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, inline, lit, struct

from fundsift.analyses.rules import (
    DEFAULT_LIMITS,
    RuleLimits,
    rule_counts,
    rule_conditions,
)
from fundsift.functions.money import ratio


def _confusion_matrix(rule: str, is_flagged: Column) -> Column:
    is_fraud = col("confirmed")
    return struct(
        lit(rule).alias("rule"),
        count_if(is_flagged & is_fraud).alias("tp"),
        count_if(is_flagged & ~is_fraud).alias("fp"),
        count_if(~is_flagged & is_fraud).alias("fn"),
        count_if(~is_flagged & ~is_fraud).alias("tn"),
    )


def rule_label_evaluation(
    payments: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the sender-level confusion matrix, precision and recall for each rule and ``any``."""
    conditions = rule_conditions(limits)
    conditions["any"] = reduce(or_, conditions.values())
    matrices = array(
        *(
            _confusion_matrix(rule, is_flagged)
            for rule, is_flagged in conditions.items()
        )
    )
    true_positives = col("tp")
    return (
        rule_counts(payments, limits)
        .agg(matrices.alias("cells"))
        .select(inline("cells"))
        .withColumn(
            "precision_pct", ratio(100 * true_positives, true_positives + col("fp"))
        )
        .withColumn(
            "recall_pct", ratio(100 * true_positives, true_positives + col("fn"))
        )
    )


def rule_threshold_sweep(
    payments: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute precision and recall per rule, using each observed count as an inclusive threshold.

    The window functions run over a histogram. Counts that sum to at most n payments have fewer
    than sqrt(2n) distinct values, so the histogram stays small at any scale.
    """
    counts = rule_counts(payments, limits).select(
        "confirmed",
        col("band_wires").alias("structuring"),
        col("total_wires").alias("velocity"),
        col("conversions").alias("currency_mismatch"),
    )
    histogram = (
        counts.unpivot("confirmed", None, "rule", "threshold")
        .groupBy("rule", "threshold")
        .agg(count("*").alias("senders"), count_if("confirmed").alias("fraud"))
    )
    rule_window = Window.partitionBy("rule")
    cumulative_window = rule_window.orderBy(desc("threshold"))
    flagged_count = F.sum("senders").over(cumulative_window)
    true_positives = F.sum("fraud").over(cumulative_window)
    return histogram.select(
        "rule",
        "threshold",
        flagged_count.alias("flagged"),
        true_positives.alias("caught"),
        ratio(100 * true_positives, flagged_count).alias("precision_pct"),
        ratio(100 * true_positives, F.sum("fraud").over(rule_window)).alias(
            "recall_pct"
        ),
    ).filter("threshold > 0")
