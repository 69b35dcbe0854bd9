"""Idempotently append each daily delivery to the payment history and write its new alerts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fundsift.analyses.new_alerts import new_alerts
from fundsift.analyses.rules import DEFAULT_LIMITS, RuleLimits
from fundsift.plans.load import REJECTED_LINES, LoadCheckError, receive_delivery
from fundsift.sources.csv_files import Delivery, compute_content_hash
from fundsift.sources.files import create_marker, list_names
from fundsift.sources.schemas import PAYMENT_FIELDS, TABLE_SCHEMAS
from fundsift.sources.scratch import scratch_scope
from fundsift.sources.warehouse import Table, Warehouse

HISTORY = "payment_history"
DELIVERIES = "deliveries"
NEW_ALERTS = "new_alerts"

_APPLIED_MARKER = "_applied"

logger = logging.getLogger(__name__)


def get_payment_history_table(warehouse: Warehouse) -> Table:
    """Return the table holding the initial payments and all subsequent deliveries."""
    return warehouse.table(HISTORY, TABLE_SCHEMAS["payments"])


def _get_delivery_warehouse(warehouse: Warehouse, batch_id: int) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.path(f"{DELIVERIES}/{batch_id}"))


def _has_applied_marker(outputs: Warehouse) -> bool:
    return _APPLIED_MARKER in list_names(outputs.spark, outputs.root)


def _append_delivery(
    delivery: Delivery | str,
    batch_id: int,
    history: Table,
    outputs: Warehouse,
    limits: RuleLimits,
) -> None:
    existing = history.read()
    existing_count, max_id = existing.agg(count("*"), F.max("txn_id")).first()
    accepted, _ = receive_delivery(delivery, outputs, REJECTED_LINES)
    # Write alerts first: they cannot be recomputed once the delivery is appended to the history.
    outputs.table(NEW_ALERTS).replace(new_alerts(existing, accepted, limits))
    new_id = col("txn_id") + (0 if max_id is None else max_id + 1)
    history.append_once(
        accepted.select(new_id.alias("txn_id"), *PAYMENT_FIELDS), batch_id
    )
    expected_count = existing_count + accepted.count()
    actual_count = history.read().count()
    if actual_count != expected_count:
        raise LoadCheckError(
            f"the history should hold {expected_count} payments but holds {actual_count}"
        )
    logger.info("history grown from %d to %d payments", existing_count, actual_count)


def apply_delivery(
    delivery: Delivery | str,
    warehouse: Warehouse,
    existing: DataFrame | None = None,
    limits: RuleLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Append a delivery's valid records to the history and return the new alerts.

    A missing history table is created, seeded from ``existing`` payments if given. Deliveries are
    identified by content hash, so reapplying one at any time writes no data and returns its alerts.
    """
    spark = warehouse.spark
    history = get_payment_history_table(warehouse)
    if existing is not None and not history.exists():
        history.replace(existing)
    # The table only tracks its latest batch ID, so mark that batch applied before the next append.
    if (last_batch_id := history.last_batch()) is not None and not _has_applied_marker(
        _get_delivery_warehouse(warehouse, last_batch_id)
    ):
        create_marker(
            spark,
            _get_delivery_warehouse(warehouse, last_batch_id).path(_APPLIED_MARKER),
        )

    batch_id = compute_content_hash(spark, delivery)
    outputs = _get_delivery_warehouse(warehouse, batch_id)
    if not _has_applied_marker(outputs):
        with scratch_scope(spark):
            _append_delivery(delivery, batch_id, history, outputs, limits)
    return outputs.table(NEW_ALERTS).read().orderBy("rule", "position")
