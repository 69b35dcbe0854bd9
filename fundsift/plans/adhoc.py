"""Run ad hoc SQL queries against warehouse tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundsift.plans.daily import HISTORY, get_payment_history_table
from fundsift.plans.load import PAYMENTS
from fundsift.plans.wires import MESSAGES, message_table, round_trip_store
from fundsift.sources.scratch import checkpoint
from fundsift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class QueryResult:
    """The result of a SQL statement and its row count."""

    rows: DataFrame
    row_count: int


def read_warehouse_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the payment and message tables that exist in the warehouse, keyed by name."""
    tables = {
        PAYMENTS: warehouse.table(PAYMENTS),
        HISTORY: get_payment_history_table(warehouse),
        MESSAGES: message_table(warehouse),
        "round_trip_wires": message_table(round_trip_store(warehouse)),
    }
    return {name: table.read() for name, table in tables.items() if table.exists()}


def run_sql(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> QueryResult:
    """Register ``tables`` as temporary views and execute a Spark SQL statement once."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    result = checkpoint(spark.sql(statement))
    row_count = result.count()
    logger.info("%d rows found", row_count)
    return QueryResult(result, row_count)
