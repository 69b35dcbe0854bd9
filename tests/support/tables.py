"""Helpers for building small input tables. All accounts, names and amounts are synthetic."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fundsift.sources.schemas import TABLE_SCHEMAS

START_TIME = datetime(2024, 3, 4)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(24,6)": pa.decimal128(24, 6),
}


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(**offset)


def make_payment(
    sender: str | None, receiver: str | None = "SHOP", amount=100, **overrides
) -> dict:
    """Build a payment record from default values and the given field overrides."""
    decimal_amount = None if amount is None else Decimal(str(amount))
    defaults = {
        "txn_time": START_TIME,
        "from_bank": 1,
        "from_account": sender,
        "to_bank": 2,
        "to_account": receiver,
        "amount_received": decimal_amount,
        "receiving_currency": "Euro",
        "amount_paid": decimal_amount,
        "payment_currency": "Euro",
        "payment_format": "ACH",
        "is_laundering": 0,
    }
    return defaults | overrides


def assign_txn_ids(payments: Iterable[dict]) -> list[dict]:
    """Assign each payment a sequential ``txn_id`` in input order."""
    return [{"txn_id": txn_id, **row} for txn_id, row in enumerate(payments)]


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples using a Spark DDL schema string."""
    types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))
    }
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_payments_df(spark: SparkSession, payments: Iterable[dict]) -> DataFrame:
    return make_df(spark, assign_txn_ids(payments), TABLE_SCHEMAS["payments"])


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write each table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Set a Spark config and unset it on exit. Use only for keys the session leaves at default."""
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)
