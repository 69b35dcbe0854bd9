"""Queries that run a streaming job over an entire data directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from fundsift.plans.anomaly_run import train_anomaly_model
from fundsift.sources.tables import read_payments, read_table, read_table_stream
from fundsift.sources.warehouse import Warehouse
from fundsift.streaming import activity, arrivals, day_close, ingest, messages, profiles

_BYTES_PER_BATCH = 64 << 30


def _stream_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(
        spark, data_dir, "payments", bytes_per_batch=_BYTES_PER_BATCH
    )


def _stream_ordered_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog as one micro-batch, since table files may not be ordered by ``txn_id``."""
    return read_table_stream(spark, data_dir, "payments")


def _stream_wire_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(
        spark, data_dir, "wire_messages", bytes_per_batch=_BYTES_PER_BATCH
    )


def stream_message_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the wire message stream into the stored messages and return the resulting table."""
    warehouse = Warehouse.in_scratch(spark)
    existing_df = read_table(spark, data_dir, "stored_wires")
    ingest.start_message_upsert(
        _stream_wire_messages(spark, data_dir), warehouse, existing_df
    ).awaitTermination()
    return ingest.live_messages(warehouse).read()


def stream_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 24-hour windows, sliding every six hours, in which a sender exceeds 50 payments."""
    warehouse = Warehouse.in_scratch(spark)
    activity.start_velocity_alerts(
        _stream_payments(spark, data_dir), warehouse
    ).awaitTermination()
    return activity.velocity_alerts(warehouse).read()


def stream_structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per sender when its third just-under-threshold payment arrives."""
    warehouse = Warehouse.in_scratch(spark)
    payments = _stream_ordered_payments(spark, data_dir)
    arrivals.start_structuring_alerts(payments, warehouse).awaitTermination()
    return arrivals.structuring_alerts(warehouse).read()


def stream_amount_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that exceed five times the account's previous payment in arrival order."""
    warehouse = Warehouse.in_scratch(spark)
    payments = _stream_ordered_payments(spark, data_dir)
    arrivals.start_amount_spikes(payments, warehouse).awaitTermination()
    return arrivals.amount_spikes(warehouse).read()


def stream_payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-sender sessions of ten or more payments with gaps of at most 30 minutes."""
    warehouse = Warehouse.in_scratch(spark)
    activity.start_payment_bursts(
        _stream_payments(spark, data_dir), warehouse
    ).awaitTermination()
    return activity.payment_bursts(warehouse).read()


def stream_daily_format_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per day and payment format, updating it as late payments arrive."""
    warehouse = Warehouse.in_scratch(spark)
    activity.start_daily_format_rates(
        _stream_payments(spark, data_dir), warehouse
    ).awaitTermination()
    return activity.daily_format_rates(warehouse).read()


def stream_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics finalized 24 hours after day end, reporting late payments separately."""
    warehouse = Warehouse.in_scratch(spark)
    day_close.start_day_close(
        _stream_ordered_payments(spark, data_dir), warehouse
    ).awaitTermination()
    return day_close.read_daily_metrics(warehouse)


def stream_account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's behaviour profile incrementally from the payment stream."""
    warehouse = Warehouse.in_scratch(spark)
    payments = _stream_payments(spark, data_dir)
    payment_count = read_payments(spark, data_dir).count()
    profiles.start_account_profiles(
        payments, warehouse, expected_payments=payment_count
    ).awaitTermination()
    return profiles.live_profiles(warehouse).read()


def stream_message_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wire payment and whether a message confirmed it within an hour."""
    warehouse = Warehouse.in_scratch(spark)
    input_streams = _stream_payments(spark, data_dir), _stream_wire_messages(
        spark, data_dir
    )
    messages.start_message_match(*input_streams, warehouse).awaitTermination()
    return messages.read_confirmations(warehouse)


def stream_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the wire message stream with an anomaly model trained on the stored payments."""
    warehouse = Warehouse.in_scratch(spark)
    train_anomaly_model(read_payments(spark, data_dir), warehouse)
    messages.start_anomaly_scoring(
        _stream_wire_messages(spark, data_dir), warehouse
    ).awaitTermination()
    return messages.get_scored_messages_table(warehouse).read()
