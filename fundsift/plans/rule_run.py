"""Daily rules job for analysts: top alerts per rule and fraud rate per payment format."""

from pyspark.sql import DataFrame

from fundsift.analyses import rules
from fundsift.analyses.portfolio import format_fraud_rate
from fundsift.analyses.rules import DEFAULT_LIMITS, RuleLimits
from fundsift.functions.columns import descending_sort_keys
from fundsift.functions.money import TOTAL_TYPE
from fundsift.functions.payments import CURRENCY_PAIR, SENDER
from fundsift.operators.ranking import rank_rows
from fundsift.plans.listing import PublishedLists, publish_lists
from fundsift.sources.warehouse import Warehouse

RULE_RESULTS = "rule_results"

_COLUMNS = {
    "position": "int",
    "from_account": "string",
    "from_bank": "bigint",
    "payment_currency": "string",
    "receiving_currency": "string",
    "payment_format": "string",
    "wire_count": "bigint",
    "total_amount": TOTAL_TYPE,
    "confirmed_fraud": "bigint",
    "fraud_rate_pct": "double",
}
_COLUMN_RENAMES = {
    "total_wires": "wire_count",
    "mismatch_count": "wire_count",
    "total_transactions": "wire_count",
    "total_sent": "total_amount",
}


def run_rules(
    payments: DataFrame,
    warehouse: Warehouse,
    limits: RuleLimits = DEFAULT_LIMITS,
    top: int | None = 20,
) -> PublishedLists:
    """Write the ``top`` alerts per rule (all if ``None``) and the fraud rate per payment format."""

    def rank_by_metric(
        df: DataFrame, metric: str, tiebreakers: tuple[str, ...], top_n: int | None
    ) -> DataFrame:
        return rank_rows(
            df.withColumnsRenamed(_COLUMN_RENAMES),
            [*descending_sort_keys(metric), *tiebreakers],
            top_n,
        )

    mismatches_df = rules.currency_mismatch(payments, limits)
    result_sets = {
        "structuring": rank_by_metric(
            rules.structuring(payments, limits), "wire_count", SENDER, top
        ),
        "velocity": rank_by_metric(
            rules.high_velocity(payments, limits), "wire_count", SENDER, top
        ),
        "currency_mismatch": rank_by_metric(
            mismatches_df, "total_amount", SENDER + CURRENCY_PAIR, top
        ),
        "format_rate": rank_by_metric(
            format_fraud_rate(payments), "fraud_rate_pct", ("payment_format",), None
        ),
    }
    return publish_lists(result_sets, "rule", _COLUMNS, warehouse.table(RULE_RESULTS))
