"""Account profiles updated incrementally from the payment stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline
from pyspark.sql.streaming import StreamingQuery

from fundsift.models.profiles import (
    assemble_profiles,
    build_behavior_structs,
    filter_known_senders,
    build_total_aggregates,
)
from fundsift.sources.warehouse import KeyedTable, Warehouse
from fundsift.streaming.runtime import build_foreach_batch_writer, start

_TOTALS = "totals"
_PART_KEYS = ("from_account", "habit", "value")


def live_profiles(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the current profile of each sending account."""
    return warehouse.keyed_table("live_profiles", ["from_account"])


def start_account_profiles(
    payments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    expected_payments: int = 0,
) -> StreamingQuery:
    """Incrementally maintain profiles that match the batch output, reading each payment once.

    A streaming query allows only one update-mode aggregation, so an account's totals and behavior
    counts are rows of the same one. Each row has a fixed size, however many banks an account pays.
    The number of state partitions is sized for roughly ``expected_payments``.
    """
    totals_entry = expr(f"struct('{_TOTALS}' AS habit, string(NULL) AS value)")
    running_aggregates = (
        filter_known_senders(payments)
        .select("*", inline(array(totals_entry, *build_behavior_structs())))
        .groupBy(*_PART_KEYS)
        .agg(*build_total_aggregates())
    )
    aggregates_table = warehouse.lookup_table("live_profile_parts", _PART_KEYS)

    def upsert_profiles(updates: DataFrame, _: int) -> None:
        is_totals = col("habit") == _TOTALS
        totals = aggregates_table.upsert(updates).filter(is_totals)
        behaviors = aggregates_table.read(
            matching=totals.select("from_account")
        ).filter(~is_totals)
        profiles = assemble_profiles(totals, behaviors).drop(
            "total_received", "is_fraud"
        )
        live_profiles(warehouse).upsert(profiles)

    writer = build_foreach_batch_writer(running_aggregates, upsert_profiles, "update")
    return start(writer, warehouse, "account_profiles", every, expected_payments)
