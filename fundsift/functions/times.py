"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``unix_timestamp`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These helpers are independent of that zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    make_dt_interval,
    replace,
    substring_index,
    timestamp_seconds,
    unix_micros,
)

from fundsift.functions.columns import ColumnOrName, as_column

DAY = timedelta(days=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_whole_seconds(span: timedelta) -> int:
    """Convert a duration to seconds, requiring a positive whole number."""
    if span <= timedelta(0) or span.microseconds:
        raise ValueError(
            f"a time span must be a positive whole number of seconds, not {span}"
        )
    return span // timedelta(seconds=1)


def interval(span: timedelta) -> Column:
    """Return an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL {to_whole_seconds(span)} SECONDS")


def time_bucket(timestamp: ColumnOrName, span: timedelta) -> Column:
    """Return the index of the bucket of width ``span`` that contains ``timestamp``."""
    elapsed = as_column(timestamp) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return floor(elapsed.cast("bigint") / to_whole_seconds(span))


def as_instant(timestamp: ColumnOrName) -> Column:
    """Interpret a timestamp as UTC for Spark APIs that require instants, such as watermarks."""
    return timestamp_seconds(
        (as_column(timestamp) - expr(_EPOCH)).cast("decimal(18,6)")
    )


def as_wall_time(instant: ColumnOrName) -> Column:
    """Convert an instant to ``timestamp_ntz`` in UTC; the inverse of :func:`as_instant`."""
    seconds = unix_micros(instant).cast("decimal(20,0)") / 1_000_000
    return expr(_EPOCH) + make_dt_interval(secs=seconds)


def format_minute(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy/MM/dd HH:mm``."""
    iso_text = substring_index(as_column(timestamp).cast("string"), ":", 2)
    return replace(iso_text, lit("-"), lit("/"))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for load and report timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with exactly the given wall-clock time."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
