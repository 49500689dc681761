"""Numeric and timestamp helpers that are overflow-safe and independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MIB = 1 << 20
MICROS_PER_SECOND = 1_000_000


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, truncating toward zero. The ``/`` operator would cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor, rounding up. Return 0 if the dividend is zero or negative."""
    return F.when(dividend > 0, int_div(dividend - 1, divisor) + 1).when(
        dividend <= 0, 0
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when((value > 0) & (value < float("inf")), value)


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    seconds = (timestamp - F.expr("timestamp_ntz '1970-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def format_year_month(timestamp: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return F.date_format(timestamp.cast("date"), "yyyy-MM")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def utc_now() -> Column:
    """Return the current UTC time as a ``timestamp_ntz`` literal, captured at call time."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
