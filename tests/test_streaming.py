"""Test that streaming jobs match batch results across micro-batch splits, restarts and replays."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from fundsift.queries import get_reference_sql
from fundsift.sources import warehouse as storage
from fundsift.sources.schemas import TABLE_SCHEMAS
from fundsift.sources.tables import read_table, read_table_stream
from fundsift.streaming import activity, arrivals, day_close, ingest, profiles
from tests.support.awkward import HEADER, csv_line
from tests.support.compare import assert_rows
from tests.support.tables import make_arrow_table, time_at, assign_txn_ids, make_payment

PAYMENT_JOBS = {
    "stream_velocity_windows": (
        activity.start_velocity_alerts,
        activity.velocity_alerts,
    ),
    "stream_daily_format_rates": (
        activity.start_daily_format_rates,
        activity.daily_format_rates,
    ),
    "stream_payment_bursts": (activity.start_payment_bursts, activity.payment_bursts),
    "stream_structuring_alerts": (
        arrivals.start_structuring_alerts,
        arrivals.structuring_alerts,
    ),
    "stream_amount_spikes": (arrivals.start_amount_spikes, arrivals.amount_spikes),
    "stream_account_profiles": (
        profiles.start_account_profiles,
        profiles.live_profiles,
    ),
}


class IncrementalSource:
    """A streaming source table that grows by one Parquet file at a time."""

    def __init__(self, spark, data_dir: Path, table_name: str) -> None:
        self._folder = data_dir / f"{table_name}.parquet"
        self._schema = TABLE_SCHEMAS[table_name]
        self._folder.mkdir()
        self.stream = read_table_stream(spark, str(data_dir), table_name)

    def add(self, rows: list[dict]) -> None:
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            make_arrow_table(rows, self._schema), self._folder / f"{file_index}.parquet"
        )


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs a query and injects a failure right after its Nth commit."""

    def run_until_failure(start_query, fail_after_commits: int = 1) -> None:
        create_marker = storage.create_marker
        marker_paths = []

        def commit_then_fail(spark, path):
            create_marker(spark, path)
            marker_paths.append(path)
            if len(marker_paths) == fail_after_commits:
                raise ConnectionError("lost the cluster")

        with monkeypatch.context() as patch:
            patch.setattr(storage, "create_marker", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="lost the cluster"):
                start_query().awaitTermination()

    return run_until_failure


def test_file_with_old_mtime_is_processed_after_restart(spark, warehouse, tmp_path):
    source = IncrementalSource(spark, tmp_path, "payments")
    for file_index, age_days in enumerate((0, 30)):
        source.add(assign_txn_ids([make_payment("A")] * 5))
        mtime = time.time() - age_days * 86_400
        os.utime(
            tmp_path / "payments.parquet" / f"{file_index}.parquet", (mtime, mtime)
        )
        activity.start_daily_format_rates(source.stream, warehouse).awaitTermination()
    assert_rows(
        activity.daily_format_rates(warehouse).read().select("total_transactions"),
        [(10,)],
    )


def test_days_close_exactly_once_across_batches_and_failures(
    spark, warehouse, tmp_path, crash
):
    source = IncrementalSource(spark, tmp_path, "payments")
    hours = [1, 47.99, 2, 48, 3, None, -30, 24, 120, 47]
    rows = assign_txn_ids(
        make_payment("A", txn_time=None if h is None else time_at(hours=h))
        for h in hours
    )
    for fail_after_commits, batch in enumerate(
        (rows[:3], rows[3:7], rows[7:]), start=1
    ):
        source.add(batch)
        crash(
            lambda: day_close.start_day_close(source.stream, warehouse),
            fail_after_commits,
        )
        day_close.start_day_close(source.stream, warehouse).awaitTermination()

    expected_by_day = {
        -2: (0, 0, 1),
        0: (3, 2, 1),
        1: (8, 2, 1),
        2: (8, 1, 0),
        5: (None, 1, 0),
    }
    expected = [
        (time_at(days=day).date(), *metrics) for day, metrics in expected_by_day.items()
    ]
    metrics_df = day_close.read_daily_metrics(warehouse)
    actual_df = metrics_df.select("txn_date", "closed_by", "counted", "set_aside")
    assert_rows(actual_df, [*expected, (None, None, 0, 1)])
    assert day_close.get_closed_days_table(warehouse).read().count() == 3
    expected_late = [
        (4, "day_closed"),
        (5, "no_time"),
        (6, "day_closed"),
        (9, "day_closed"),
    ]
    assert_rows(
        day_close.get_late_payments_table(warehouse).read().select("txn_id", "reason"),
        expected_late,
    )


def test_late_payment_merges_two_bursts(spark, warehouse, tmp_path):
    source = IncrementalSource(spark, tmp_path, "payments")
    rows = assign_txn_ids(
        make_payment("A", txn_time=time_at(minutes=m))
        for m in [*range(10), *range(69, 79), 39]
    )
    for batch, bursts in (
        (rows[:-1], [(0, 9, 10), (69, 78, 10)]),
        (rows[-1:], [(0, 78, 21)]),
    ):
        source.add(batch)
        activity.start_payment_bursts(source.stream, warehouse).awaitTermination()
        actual_df = activity.payment_bursts(warehouse).read()
        expected = [
            (time_at(minutes=first), time_at(minutes=last), count)
            for first, last, count in bursts
        ]
        assert_rows(actual_df.select("first_wire", "last_wire", "wire_count"), expected)


def test_out_of_order_payment_does_not_duplicate_spike(spark, warehouse, tmp_path):
    source = IncrementalSource(spark, tmp_path, "payments")
    rows = assign_txn_ids(
        make_payment("A", amount=amount) for amount in (2_000, 2_000, 20_000, 30_000)
    )
    for batch in (rows[1:3], rows[:1], rows[3:]):
        source.add(batch)
        arrivals.start_amount_spikes(source.stream, warehouse).awaitTermination()
    spikes_df = arrivals.amount_spikes(warehouse).read()
    assert_rows(spikes_df.select("txn_id", "previous_txn_id"), [(2, 1)])


@pytest.mark.parametrize(
    ("name", "alerts"), [("stream_velocity_windows", 4), ("stream_payment_bursts", 1)]
)
def test_drops_only_payments_later_than_max_delay(
    spark, warehouse, tmp_path, name, alerts
):
    start_query, get_table = PAYMENT_JOBS[name]
    source = IncrementalSource(spark, tmp_path, "payments")
    for days_by_sender in ({"ON TIME": 20}, {"LATE": 18, "TOO LATE": 0}):
        sender_days = days_by_sender.items()
        source.add(
            assign_txn_ids(
                [
                    make_payment(sender, txn_time=time_at(days=day))
                    for sender, day in sender_days
                ]
                * 51
            )
        )
        start_query(
            source.stream, warehouse, max_delay=timedelta(days=5)
        ).awaitTermination()
    actual_df = get_table(warehouse).read().groupBy("from_account").count()
    assert_rows(actual_df, [("ON TIME", alerts), ("LATE", alerts)])


def test_landing_files_are_loaded_exactly_once(warehouse, tmp_path, crash):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_landing_file(file_name: str, *lines: str) -> None:
        (landing_dir / file_name).write_text("\n".join([HEADER, *lines]))

    valid_line = csv_line(make_payment("A"))
    laundering_line = csv_line(
        make_payment("B", txn_time=time_at(days=1), is_laundering=1)
    )
    write_landing_file("b.csv", valid_line, "cut", "", valid_line, laundering_line)
    write_landing_file("only header.csv")
    crash(lambda: ingest.start_file_loader(str(landing_dir), warehouse))
    write_landing_file("a.csv", HEADER)
    ingest.start_file_loader(str(landing_dir), warehouse).awaitTermination()

    rejects_df = ingest.get_landed_rejects_table(warehouse).read()
    summary_df = ingest.summarize_file_loads(
        ingest.get_landed_records_table(warehouse).read(), rejects_df
    )
    expected = [
        ("a.csv", 0, 1, 0, None, None, None),
        ("b.csv", 3, 1, 1, 300, time_at(), time_at(days=1)),
    ]
    assert_rows(summary_df, expected)
    assert_rows(
        rejects_df,
        [("a.csv", 2, "txn_time", HEADER), ("b.csv", 3, "field_count", "cut")],
    )
