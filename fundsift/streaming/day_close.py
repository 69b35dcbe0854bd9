"""Finalize daily metrics so that an unbounded stream only keeps state for open days.

A date closes with the first payment whose time is at least the allowed delay after the date's end.
A watermark would close it only after the micro-batch, and would silently drop late payments. Here
the result is independent of micro-batch boundaries, but payments must arrive in ``txn_id`` order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from fundsift.analyses.rules import DEFAULT_LIMITS, RuleLimits
from fundsift.functions.columns import first_matching_name, zero_if_null
from fundsift.functions.money import widen_amount
from fundsift.functions.payments import SENDER, is_labelled, txn_date
from fundsift.functions.times import DAY, interval
from fundsift.operators.stacking import union_by_name
from fundsift.sources.files import create_marker, list_names
from fundsift.sources.schemas import TABLE_SCHEMAS
from fundsift.sources.scratch import materialize
from fundsift.sources.tables import create_empty_df
from fundsift.sources.warehouse import Table, Warehouse
from fundsift.streaming.runtime import build_foreach_batch_writer, start

_STATE_FOLDER = "open_days"
_SUM_COLUMNS = ("counted", "fraud_count", "total_volume", "band_wires")
_METRICS_SCHEMA = (
    "txn_date date, counted bigint, fraud_count bigint, total_volume decimal(38,6)"
)
_STATE_SCHEMAS = {
    "senders": f"{_METRICS_SCHEMA}, band_wires bigint, from_account string, from_bank bigint",
    # Per date, the first payment that was late enough to close it but not the following date.
    "closers": "txn_date date, txn_id bigint",
}


def get_closed_days_table(warehouse: Warehouse) -> Table:
    """Return the table of final metrics for each closed date with on-time payments."""
    schema = f"{_METRICS_SCHEMA}, structuring_alerts bigint, velocity_alerts bigint"
    return warehouse.table("closed_days", schema)


def get_late_payments_table(warehouse: Warehouse) -> Table:
    """Return the table of quarantined payments, with ``reason`` ``no_time`` or ``day_closed``."""
    return warehouse.table(
        "late_payments", f"{TABLE_SCHEMAS['payments']}, reason string"
    )


def _read_state(warehouse: Warehouse, name: str) -> DataFrame:
    spark = warehouse.spark
    state = warehouse.folder(_STATE_FOLDER)
    if not state.exists():
        return create_empty_df(spark, _STATE_SCHEMAS[name])
    return spark.read.schema(_STATE_SCHEMAS[name]).parquet(
        f"{state.latest_folder()}/{name}"
    )


def _find_closing_payments(dates: DataFrame, closing_payments: DataFrame) -> DataFrame:
    """Find the payment that closed each date. One row per date keeps the global window small."""
    closed_by = (
        F.min("txn_id").over(Window.orderBy(desc("txn_date"))).alias("closed_by")
    )
    by_date = (
        union_by_name([dates, closing_payments])
        .filter("txn_date IS NOT NULL")
        .groupBy("txn_date")
    )
    return by_date.agg(F.min("txn_id").alias("txn_id")).select("txn_date", closed_by)


def _aggregate_daily_metrics(sender_totals: DataFrame, limits: RuleLimits) -> DataFrame:
    return sender_totals.groupBy("txn_date").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS[:-1]),
        count_if(limits.is_structuring("band_wires")).alias("structuring_alerts"),
        count_if(limits.is_high_velocity("counted")).alias("velocity_alerts"),
    )


def _aggregate_sender_totals(
    on_time_payments: DataFrame, previous_totals: DataFrame, limits: RuleLimits
) -> DataFrame:
    labelled = is_labelled().cast("int")
    in_band = limits.in_band().cast("int")
    increment_exprs = (lit(1), labelled, widen_amount("amount_paid"), in_band)
    increments = on_time_payments.withColumns(dict(zip(_SUM_COLUMNS, increment_exprs)))
    sums = (zero_if_null(F.sum(name)).alias(name) for name in _SUM_COLUMNS)
    return (
        union_by_name([increments, previous_totals])
        .groupBy("txn_date", *SENDER)
        .agg(*sums)
    )


def start_day_close(
    payments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    limits: RuleLimits = DEFAULT_LIMITS,
    max_delay: timedelta = DAY,
) -> StreamingQuery:
    """Write each date's metrics once, ``max_delay`` after it ends, and quarantine late payments."""
    state = warehouse.folder(_STATE_FOLDER)
    last_closed_date = (
        (col("txn_time") - interval(max_delay + DAY)).cast("date").alias("txn_date")
    )
    reason = first_matching_name(
        {"no_time": isnull("txn_time"), "day_closed": col("txn_id") > col("closed_by")}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_marker = f"_batch_{batch_id}"
        if state.exists() and commit_marker in list_names(
            warehouse.spark, state.latest_folder()
        ):
            return
        candidates = batch_df.select(last_closed_date, "txn_id").union(
            _read_state(warehouse, "closers")
        )
        closing_payments = materialize(
            candidates.groupBy("txn_date").agg(F.min("txn_id").alias("txn_id"))
        )
        dated_payments = batch_df.select("*", txn_date())
        previous_totals = _read_state(warehouse, "senders")
        dates = union_by_name([dated_payments, previous_totals]).select("txn_date")
        closed_dates = broadcast(
            materialize(_find_closing_payments(dates, closing_payments).dropna())
        )

        classified = dated_payments.join(closed_dates, "txn_date", "left").withColumn(
            "reason", reason
        )
        sender_totals = materialize(
            _aggregate_sender_totals(
                classified.filter("reason IS NULL"), previous_totals, limits
            )
        )
        late_payments = classified.filter("reason IS NOT NULL").select(
            *batch_df.columns, "reason"
        )
        get_late_payments_table(warehouse).append_once(late_payments, batch_id)
        closed_totals = sender_totals.join(closed_dates, "txn_date", "left_semi")
        get_closed_days_table(warehouse).append_once(
            _aggregate_daily_metrics(closed_totals, limits), batch_id
        )

        def write_state(folder: str) -> None:
            sender_totals.join(closed_dates, "txn_date", "left_anti").write.parquet(
                f"{folder}/senders"
            )
            closing_payments.write.parquet(f"{folder}/closers")
            create_marker(warehouse.spark, f"{folder}/{commit_marker}")

        state.publish(write_state)

    return start(
        build_foreach_batch_writer(payments, process_batch),
        warehouse,
        "day_close",
        every,
    )


def read_daily_metrics(
    warehouse: Warehouse, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return metrics for open and closed dates, counting quarantined payments in ``set_aside``."""
    late_counts = (
        get_late_payments_table(warehouse)
        .read()
        .groupBy(txn_date())
        .agg(count("*").alias("set_aside"))
    )
    open_metrics = _aggregate_daily_metrics(_read_state(warehouse, "senders"), limits)
    metric_columns = ["counted", "set_aside", *open_metrics.columns[2:]]
    days = union_by_name(
        [get_closed_days_table(warehouse).read(), open_metrics, late_counts]
    ).groupBy("txn_date")
    days = days.agg(*(zero_if_null(F.sum(name)).alias(name) for name in metric_columns))
    closing_payments = _find_closing_payments(
        days.select("txn_date"), _read_state(warehouse, "closers")
    )
    return days.join(closing_payments, "txn_date", "left").select(
        "txn_date", "closed_by", *metric_columns
    )
