"""Payment confirmation and anomaly scoring on the live wire message feed."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from fundsift.analyses.messages import WIRE_FORMAT
from fundsift.functions.columns import zero_if_null
from fundsift.functions.parsing import parse_integer
from fundsift.functions.payments import mismatch_flag, wire_id
from fundsift.functions.times import time_bucket, to_whole_seconds
from fundsift.models.anomaly import AnomalyModel
from fundsift.operators.stacking import union_by_name
from fundsift.plans.anomaly_run import load_anomaly_model
from fundsift.sources.scratch import materialize
from fundsift.sources.warehouse import Table, Warehouse
from fundsift.sources.xml_reader import accepted_messages, parse_payloads
from fundsift.streaming.runtime import (
    build_foreach_batch_writer,
    start,
    with_event_time,
)


def _count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        counts = grouped.aggregate([([], "count_all")]).select(
            [*batch.schema.names, "count_all"]
        )
        yield from counts.rename_columns({"count_all": "copies"}).to_batches()


def _get_confirmation_log_table(warehouse: Warehouse) -> Table:
    """Return the log table with one row per wire payment read and one per confirmation."""
    schema = """txn_id bigint, wire_id string, txn_time timestamp_ntz,
        received_at timestamp_ntz, copies bigint"""
    return warehouse.table("confirmation_log", schema)


def start_message_match(
    payments: DataFrame,
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    deadline: timedelta = timedelta(hours=1),
    max_delay: timedelta | None = None,
) -> StreamingQuery:
    """Join wire payments to valid messages with the same id received within ``deadline``.

    Either stream may run ahead. To avoid skew from an id that is resent indefinitely, the join
    key includes a time bucket and duplicates are pre-aggregated before the shuffle.
    """
    wire_payments = payments.filter(
        (col("payment_format") == WIRE_FORMAT) & isnotnull("txn_time")
    ).select("txn_id", wire_id(), "txn_time")
    messages = (
        accepted_messages(parse_payloads(feed.select("received_at", "payload")))
        .filter("wire_id IS NOT NULL")
        .select("wire_id", "received_at")
        .mapInArrow(
            _count_duplicates,
            "wire_id string, received_at timestamp_ntz, copies bigint",
        )
        .withColumn("period", time_bucket("received_at", deadline))
    )
    period = time_bucket("txn_time", deadline)
    bucketed_payments = wire_payments.withColumn(
        "period", explode(array(period, period + 1))
    )
    within_deadline = f"seen_at BETWEEN sent_at AND sent_at + INTERVAL {to_whole_seconds(deadline)} SECONDS"
    confirmed = (
        with_event_time(bucketed_payments, "txn_time", "sent_at", max_delay)
        .join(
            with_event_time(messages, "received_at", "seen_at", max_delay),
            ["wire_id", "period"],
        )
        .filter(within_deadline)
        .select(*wire_payments.columns, "received_at", "copies")
    )
    writer = build_foreach_batch_writer(
        union_by_name([wire_payments, confirmed]),
        _get_confirmation_log_table(warehouse).append_once,
    )
    return start(writer, warehouse, "message_match", every)


def read_confirmations(warehouse: Warehouse) -> DataFrame:
    """Return each wire payment's status: ``confirmed`` if a message matched, else ``overdue``."""
    return (
        _get_confirmation_log_table(warehouse)
        .read()
        .groupBy("txn_id", "wire_id", "txn_time")
        .agg(
            zero_if_null(F.sum("copies")).alias("confirmations"),
            F.min("received_at").alias("confirmed_at"),
        )
        .withColumn("status", expr("if(confirmations > 0, 'confirmed', 'overdue')"))
    )


def get_scored_messages_table(warehouse: Warehouse) -> Table:
    """Return the table of valid messages and their anomaly scores."""
    return warehouse.table("scored_messages")


def score_messages(feed: DataFrame, model: AnomalyModel) -> DataFrame:
    """Validate a batch of the feed and score its valid messages as if they were payments."""
    messages = materialize(accepted_messages(parse_payloads(feed)))
    bank_columns = {
        name: parse_integer(col(name), "bigint") for name in ("from_bank", "to_bank")
    }
    return model.score(messages.withColumns(bank_columns), row_id="message_seq").select(
        "message_seq",
        "wire_id",
        "amount_paid",
        mismatch_flag().alias("currency_mismatch"),
        "anomaly_score",
        "ai_flag",
    )


def start_anomaly_scoring(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Score messages on arrival with the warehouse's saved model, which is never refitted here."""
    model = load_anomaly_model(warehouse)

    def score_batch(messages: DataFrame, batch_id: int) -> None:
        get_scored_messages_table(warehouse).append_once(
            score_messages(messages, model), batch_id
        )

    return start(
        build_foreach_batch_writer(feed, score_batch),
        warehouse,
        "anomaly_scoring",
        every,
    )
