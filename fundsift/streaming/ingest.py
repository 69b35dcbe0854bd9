"""Streaming ingestion of payment files and the wire message feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from fundsift.functions.money import total
from fundsift.functions.payments import is_labelled
from fundsift.operators.stacking import union_by_name
from fundsift.sources import csv_files, xml_reader
from fundsift.sources.csv_files import Delivery
from fundsift.sources.message_table import MessageTable
from fundsift.sources.schemas import PAYMENT_FIELDS, ddl
from fundsift.sources.scratch import materialize
from fundsift.sources.warehouse import Table, Warehouse
from fundsift.streaming.runtime import build_foreach_batch_writer, start


def get_landed_records_table(warehouse: Warehouse) -> Table:
    """Return the table of valid records from all ingested files."""
    schema = f"file_name string, line_no bigint, {ddl(PAYMENT_FIELDS)}"
    return warehouse.table("landed_records", schema)


def get_landed_rejects_table(warehouse: Warehouse) -> Table:
    """Return the table of rejected lines from all ingested files."""
    schema = "file_name string, line_no bigint, reason string, line_text string"
    return warehouse.table("landed_rejects", schema)


def start_file_loader(
    delivery: Delivery | str,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load each CSV file in the landing folder exactly once and quarantine invalid lines."""

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        records = Delivery.of(delivery).traced(csv_files.parse_file_records(lines))
        get_landed_rejects_table(warehouse).append_once(
            csv_files.rejected_lines(records), batch_id
        )
        accepted = csv_files.filter_valid_records(records).drop("txn_id")
        get_landed_records_table(warehouse).append_once(accepted, batch_id)

    lines = csv_files.stream_lines(warehouse.spark, delivery, files_per_batch)
    return start(
        build_foreach_batch_writer(lines, load_batch), warehouse, "file_loader", every
    )


def summarize_file_loads(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return load statistics for each file with at least one accepted or rejected record."""
    records = union_by_name([accepted, rejected])
    return records.groupBy("file_name").agg(
        count_if(isnull("reason")).alias("accepted"),
        count("reason").alias("rejected"),
        count_if(is_labelled()).alias("fraud_count"),
        total("amount_paid").alias("total_paid"),
        F.min("txn_time").alias("first_time"),
        F.max("txn_time").alias("last_time"),
    )


def live_messages(warehouse: Warehouse) -> MessageTable:
    """Return the message table that the feed is upserted into."""
    return MessageTable(warehouse, "live_messages", source="message_seq")


def get_feed_rejects_table(warehouse: Warehouse) -> Table:
    """Return the table of rejected feed messages and their payloads."""
    schema = "message_seq bigint, wire_id string, reason string, field string, payload string"
    return warehouse.table("feed_rejects", schema)


def start_message_upsert(
    feed: DataFrame,
    warehouse: Warehouse,
    existing: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the feed's valid messages by id and quarantine the invalid ones.

    The highest ``message_seq`` per id is kept, regardless of arrival order. The table is created
    on the first start and seeded with the ``existing`` rows, if any.
    """
    table = live_messages(warehouse)
    table.create_if_absent(existing)

    def upsert_batch(messages: DataFrame, batch_id: int) -> None:
        parsed = materialize(
            xml_reader.parse_payloads(messages, keep_refused_payloads=True)
        )
        get_feed_rejects_table(warehouse).append_once(
            xml_reader.rejected_payloads(parsed), batch_id
        )
        table.upsert(xml_reader.accepted_messages(parsed), arrival=["message_seq"])

    return start(
        build_foreach_batch_writer(feed, upsert_batch),
        warehouse,
        "message_upsert",
        every,
    )
