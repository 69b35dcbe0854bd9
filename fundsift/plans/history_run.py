"""Run all five payment history analyses for accounts with known laundering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, rank

from fundsift.analyses import history
from fundsift.functions.columns import descending_sort_keys
from fundsift.functions.money import TOTAL_TYPE
from fundsift.functions.payments import SENDER
from fundsift.operators.ranking import rank_rows
from fundsift.plans.listing import PublishedLists, publish_lists
from fundsift.sources.warehouse import Warehouse

HISTORY_RESULTS = "history_results"

_COLUMNS = {
    "txn_id": "bigint",
    "from_account": "string",
    "from_bank": "bigint",
    "figure": TOTAL_TYPE,
}


def _get_top_payments(payments: DataFrame, measure: str, top: int) -> DataFrame:
    return rank_rows(payments, [*descending_sort_keys(measure), "txn_id"], top)


def _get_top_accounts(payments: DataFrame, top: int) -> DataFrame:
    """Return the top senders by fraud count, with their ``risk_rank``.

    Ranking after the limit is exact because every higher-ranked sender is also included.
    """
    senders = history.labelled_account_stats(payments)
    top_senders = rank_rows(
        senders, [*descending_sort_keys("fraud_count"), *SENDER], top
    )
    return top_senders.withColumn(
        "risk_rank", rank().over(Window.orderBy(desc("fraud_count")))
    )


def run_history(
    payments: DataFrame,
    warehouse: Warehouse,
    top: int = 15,
    limits: history.SpikeLimits = history.DEFAULT_SPIKE_LIMITS,
) -> PublishedLists:
    """Write the results of each ``analysis``, with its metric in the ``figure`` column.

    ``amount_rank`` and ``running_total`` are computed over each account's labelled payments. Only
    the ``top`` rows are kept for the largest spikes (``spike``, in percent), the largest payments
    with a subsequent payment (``next_wire``, the amount change) and the senders (``account_rank``).
    """
    labelled = history.get_labelled_payments(payments)
    spikes = _get_top_payments(
        history.amount_spikes(payments, limits), "pct_of_previous", top
    )
    next_wires = _get_top_payments(history.next_wire(labelled), "current_amount", top)
    analyses = {
        "amount_rank": (history.rank_by_amount(labelled), "rank_by_amount"),
        "running_total": (history.running_total(labelled), "running_total"),
        "spike": (spikes, "pct_of_previous"),
        "next_wire": (next_wires, "change_in_amount"),
        "account_rank": (_get_top_accounts(payments, top), "risk_rank"),
    }
    results = {
        name: df.withColumn("figure", col(metric_col).cast(TOTAL_TYPE))
        for name, (df, metric_col) in analyses.items()
    }
    return publish_lists(
        results, "analysis", _COLUMNS, warehouse.table(HISTORY_RESULTS)
    )
