"""Detect alerts triggered by new payments that historical payments alone did not trigger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from fundsift.analyses.rules import DEFAULT_LIMITS, RuleLimits
from fundsift.functions.columns import descending_sort_keys
from fundsift.functions.money import total
from fundsift.functions.payments import CURRENCY_PAIR, SENDER, is_conversion
from fundsift.operators.folds import row_count
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.pruning import bloom_prefilter
from fundsift.operators.stacking import union_by_name
from fundsift.sources.scratch import materialize


def _explode_rule_matches(payments: DataFrame, limits: RuleLimits) -> DataFrame:
    """Return one row per payment and matching rule, with its ``group`` and ``needed`` threshold."""
    null_currencies = [lit(None).cast("string").alias(name) for name in CURRENCY_PAIR]
    rules = {
        "structuring": (limits.in_band(), null_currencies, limits.min_band_wires),
        "velocity": (lit(True), null_currencies, limits.max_normal_wires + 1),
        "currency_mismatch": (
            is_conversion(),
            CURRENCY_PAIR,
            limits.max_normal_conversions + 1,
        ),
    }
    rule_structs = (
        struct(
            struct(lit(rule).alias("rule"), *SENDER, *currencies).alias("group"),
            lit(max(threshold, 1)).alias("needed"),
            condition.alias("counts"),
        )
        for rule, (condition, currencies, threshold) in rules.items()
    )
    return payments.select("*", inline(array(*rule_structs))).filter("counts")


def new_alerts(
    history: DataFrame, new_records: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find groups that reach a rule's threshold only once ``new_records`` are included.

    Groups are ranked per rule, as in the rule run. ``file_name`` and ``line_no`` identify the
    record that triggers the alert. ``history`` is prefiltered to the senders in ``new_records``
    before the shuffle.
    """
    sender_history = bloom_prefilter(history, new_records.select(*SENDER))
    triggered = materialize(
        _explode_rule_matches(union_by_name([sender_history, new_records]), limits)
        .groupBy("group", "needed")
        .agg(
            count_if(isnull("line_no")).alias("wires_before"),
            count("*").alias("wire_count"),
            total("amount_paid").alias("total_amount"),
        )
        .filter("wires_before < needed AND needed <= wire_count")
        .selectExpr("*", "group.*", "needed - wires_before AS nth")
    )
    prefiltered = bloom_prefilter(
        _explode_rule_matches(new_records, limits), triggered.select("group")
    )
    candidates = materialize(
        prefiltered.select("group", "txn_id", "file_name", "line_no")
    )
    numbered = with_window_aggregates(
        candidates, ["group"], ["txn_id"], nth=row_count()
    )

    rank_metric = expr("if(rule = 'currency_mismatch', total_amount, wire_count)")
    sort_keys = [*descending_sort_keys(rank_metric), *SENDER, *CURRENCY_PAIR]
    detail_columns = (
        "wires_before",
        "wire_count",
        "total_amount",
        "file_name",
        "line_no",
    )
    return (
        with_window_aggregates(triggered, ["rule"], sort_keys, position=row_count())
        .join(numbered, ["group", "nth"])
        .select("rule", "position", *SENDER, *CURRENCY_PAIR, *detail_columns)
    )
