"""Streaming event-time metrics: velocity windows, bursts and daily fraud rates.

All three are streaming aggregations, so a high-volume account's payments are partially aggregated
before the shuffle, and a late payment simply updates the affected rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, unix_seconds, when, window
from pyspark.sql.streaming import StreamingQuery

from fundsift.analyses.portfolio import fraud_counts, fraud_rate
from fundsift.analyses.rules import DEFAULT_LIMITS, RuleLimits
from fundsift.functions.money import total
from fundsift.functions.payments import SENDER, txn_date
from fundsift.functions.times import as_wall_time, interval, to_whole_seconds
from fundsift.sources.warehouse import KeyedTable, Warehouse
from fundsift.streaming.runtime import (
    build_foreach_batch_writer,
    start,
    build_upsert_writer,
    with_event_time,
)


def velocity_alerts(warehouse: Warehouse) -> KeyedTable:
    """Return the table of windows in which a sender breached the velocity limit."""
    return warehouse.keyed_table("velocity_alerts", ["window_start", *SENDER])


def start_velocity_alerts(
    payments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    limits: RuleLimits = DEFAULT_LIMITS,
    length: str = "24 hours",
    slide: str = "6 hours",
    max_delay: timedelta | None = None,
) -> StreamingQuery:
    """Count each sender's payments in sliding windows and upsert the resulting alerts."""
    alerts = (
        with_event_time(payments, "txn_time", "paid_at", max_delay)
        .groupBy(window("paid_at", length, slide), *SENDER)
        .agg(count("*").alias("wire_count"), total("amount_paid").alias("total_amount"))
        .filter(limits.is_high_velocity("wire_count"))
        .select(as_wall_time("window.start").alias("window_start"), "*")
        .drop("window")
    )
    return start(
        build_upsert_writer(alerts, velocity_alerts(warehouse)),
        warehouse,
        "velocity_alerts",
        every,
    )


def daily_format_rates(warehouse: Warehouse) -> KeyedTable:
    """Return the table of payment counts, amounts and fraud rates by date and payment format."""
    return warehouse.keyed_table("daily_format_rates", ["txn_date", "payment_format"])


def start_daily_format_rates(
    payments: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the report's fraud rate for each date and payment format."""
    rates = (
        payments.groupBy(txn_date(), "payment_format")
        .agg(*fraud_counts(), total("amount_paid").alias("total_amount"))
        .select("*", fraud_rate(3))
    )
    writer = build_upsert_writer(rates, daily_format_rates(warehouse))
    return start(writer, warehouse, "daily_format_rates", every)


def payment_bursts(warehouse: Warehouse) -> KeyedTable:
    """Return the bursts table, keyed by sender because a late payment can merge two bursts."""
    return warehouse.keyed_table("payment_bursts", SENDER)


def _merge_slots_into_bursts(slots: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize slots into bursts. A sender's slot count is bounded by time span, not volume."""
    sender_window = Window.partitionBy(*SENDER).orderBy("slot")
    is_within_gap = col("first_wire") <= lag("last_wire").over(
        sender_window
    ) + interval(gap)
    return (
        slots.withColumn("opens", when(is_within_gap, 0).otherwise(1))
        .withColumn("burst", F.sum("opens").over(sender_window))
        .groupBy(*SENDER, "burst")
        .agg(
            F.min("first_wire").alias("first_wire"),
            F.max("last_wire").alias("last_wire"),
            F.sum("wire_count").alias("wire_count"),
            F.sum("total_amount").alias("total_amount"),
        )
        .drop("burst")
    )


def start_payment_bursts(
    payments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap: timedelta = timedelta(minutes=30),
    min_wires: int = 10,
    max_delay: timedelta | None = None,
) -> StreamingQuery:
    """Detect per-sender bursts of at least ``min_wires`` payments spaced at most ``gap`` apart.

    Spark's session windows either drop late rows or rewrite all sessions in every micro-batch.
    Instead, payments are aggregated in tumbling windows (slots) of length ``gap``, so a slot never
    spans two bursts, and the slots are merged again for the senders in each micro-batch.
    """
    slot_totals = (
        with_event_time(payments, "txn_time", "paid_at", max_delay)
        .groupBy(*SENDER, window("paid_at", f"{to_whole_seconds(gap)} seconds"))
        .agg(
            F.min("txn_time").alias("first_wire"),
            F.max("txn_time").alias("last_wire"),
            count("*").alias("wire_count"),
            total("amount_paid").alias("total_amount"),
        )
        .withColumn("slot", unix_seconds("window.start"))
        .drop("window")
    )
    slots_table = warehouse.lookup_table("payment_burst_slots", [*SENDER, "slot"])

    def update_bursts(updated_slots: DataFrame, _: int) -> None:
        affected_senders = slots_table.upsert(updated_slots).select(*SENDER)
        bursts = _merge_slots_into_bursts(
            slots_table.read(matching=affected_senders), gap
        )
        payment_bursts(warehouse).upsert(bursts.filter(col("wire_count") >= min_wires))

    return start(
        build_foreach_batch_writer(slot_totals, update_bursts, "update"),
        warehouse,
        "payment_bursts",
        every,
    )
