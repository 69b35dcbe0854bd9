"""Summaries and evaluation metrics for the risk model, computed from scored account profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from fundsift.functions.columns import descending_sort_keys, zero_if_null
from fundsift.functions.money import percent, ratio
from fundsift.models.risk import RISK_TIERS, RiskModel
from fundsift.operators.ranking import rank_rows

CLASS_NAMES = {0: "Legitimate", 1: "Fraud"}
SCORE_THRESHOLDS = range(0, 101, 5)

_COUNT_METRICS = ("support", "predicted", "correct")
_RATE_METRICS = ("precision_rate", "recall_rate", "f1")


def compute_tier_distribution(scored_df: DataFrame) -> DataFrame:
    """Return the count and percentage of accounts in each non-empty risk tier."""
    tier_rank = array_position(lit(list(RISK_TIERS)), col("risk_category")).cast("int")
    return (
        scored_df.groupBy("risk_category")
        .agg(tier_rank.alias("tier_no"), count("*").alias("account_count"))
        .withColumn("all_accounts", F.sum("account_count").over(Window.partitionBy()))
        .withColumn("pct", percent("account_count", "all_accounts", 1).cast("double"))
    )


def investigation_queue(scored_df: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` highest-risk accounts with the key metrics for an investigation."""
    status = when(col("is_fraud") == 1, "CONFIRMED FRAUD").otherwise("unconfirmed")
    return rank_rows(
        scored_df, [*descending_sort_keys("risk_score"), "from_account"], top_n
    ).select(
        "position",
        "from_account",
        "total_wires",
        "total_amount",
        "avg_amount",
        "mismatch_rate",
        "unique_banks",
        "risk_score",
        "risk_category",
        "is_fraud",
        status.alias("status"),
    )


def _filter_test_split(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter("split = 'test'")


def _build_class_metrics(label: int) -> Column:
    is_actual = col("is_fraud") == label
    is_predicted = (col("fraud_probability") > 0.5).cast("int") == label
    support, predicted, correct = map(
        count_if, (is_actual, is_predicted, is_actual & is_predicted)
    )
    ratio_terms = [
        (correct, predicted),
        (correct, support),
        (2 * correct, support + predicted),
    ]
    metrics = [
        support,
        predicted,
        correct,
        *(zero_if_null(ratio(*terms)) for terms in ratio_terms),
    ]
    return struct(
        *(
            metric.alias(name)
            for name, metric in zip(_COUNT_METRICS + _RATE_METRICS, metrics)
        )
    )


def compute_model_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute test accuracy and per-class, macro and weighted precision, recall and F1."""
    class_metrics = {name: col(name) for name in CLASS_NAMES.values()}
    totals = {
        name: sum(metrics[name] for metrics in class_metrics.values())
        for name in _COUNT_METRICS
    }

    def divide_by_support(numerator: Column) -> Column:
        return zero_if_null(ratio(numerator, totals["support"]))

    def macro_average(rate: str) -> Column:
        return sum(metrics[rate] for metrics in class_metrics.values()) / len(
            class_metrics
        )

    def weighted_average(rate: str) -> Column:
        return divide_by_support(
            sum(
                metrics[rate] * metrics["support"] for metrics in class_metrics.values()
            )
        )

    measures = {
        **class_metrics,
        "accuracy": totals
        | dict.fromkeys(_RATE_METRICS, divide_by_support(totals["correct"])),
        "macro avg": totals | {rate: macro_average(rate) for rate in _RATE_METRICS},
        "weighted avg": totals
        | {rate: weighted_average(rate) for rate in _RATE_METRICS},
    }
    row_structs = (
        struct(
            lit(measure).alias("measure"),
            *(metrics[name].alias(name) for name in _COUNT_METRICS + _RATE_METRICS),
        )
        for measure, metrics in measures.items()
    )
    return (
        _filter_test_split(scored_df)
        .agg(
            *(
                _build_class_metrics(label).alias(name)
                for label, name in CLASS_NAMES.items()
            )
        )
        .select(inline(array(*row_structs)))
    )


def compute_threshold_curve(scored_df: DataFrame) -> DataFrame:
    """Compute flagged test accounts, true positives, precision and recall per score threshold."""
    # Scores have one decimal place, so this histogram has at most 2,002 entries.
    histogram_df = (
        _filter_test_split(scored_df)
        .groupBy("risk_score", "is_fraud")
        .agg(count("*").alias("accounts"))
        .agg(collect_list(struct("*")).alias("bins"))
    )

    def count_accounts(condition: str) -> Column:
        return expr(
            f"aggregate(bins, 0L, (n, bin) -> n + if({condition}, bin.accounts, 0))"
        )

    return (
        histogram_df.withColumn("cutoff", explode(lit(list(SCORE_THRESHOLDS))))
        .select(
            "cutoff",
            count_accounts("bin.is_fraud = 1").alias("test_fraud"),
            count_accounts("bin.is_fraud = 0").alias("test_legitimate"),
            count_accounts("bin.risk_score >= cutoff").alias("flagged"),
            count_accounts("bin.risk_score >= cutoff AND bin.is_fraud = 1").alias(
                "caught"
            ),
        )
        .withColumn("precision_rate", ratio("caught", "flagged"))
        .withColumn("recall_rate", ratio("caught", "test_fraud"))
    )


def get_feature_importances(model: RiskModel) -> DataFrame:
    """Return the ten features ranked by descending importance."""
    importances = model.importances()
    row_structs = (
        struct(lit(name).alias("feature"), lit(importance).alias("importance"))
        for name, importance in importances.items()
    )
    importances_df = model.codes.table.sparkSession.tvf.inline(array(*row_structs))
    return rank_rows(
        importances_df,
        [*descending_sort_keys("importance"), "feature"],
        top=len(importances),
    )
