"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ), where every day has 24 hours.

Spark's ``date_trunc`` and ``timestampdiff`` use the session time zone and shift timestamps near
daylight saving transitions. These functions do not.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrat.functions.columns import as_column


def to_epoch_seconds(ts: Column | str) -> Column:
    """Return the number of whole seconds since 1970-01-01 00:00:00."""
    return (as_column(ts) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("long")


def days_since(start: date, ts: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to the date of ``ts``."""
    return F.datediff(
        ts, F.make_date(F.lit(start.year), F.lit(start.month), F.lit(start.day))
    )


def hours_since(start: date, ts: Column | str) -> Column:
    """Return the number of whole hours from 00:00 on ``start`` to ``ts``."""
    return days_since(start, ts) * 24 + F.hour(ts)


def hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the hour."""
    midnight = as_column(ts).cast("date").cast("timestamp_ntz")
    return midnight + F.hour(ts) * F.expr("INTERVAL 1 HOUR")


def to_month_index(ts: Column | str) -> Column:
    """Return the months since the start of year 0, so consecutive months always differ by one."""
    return F.year(ts) * 12 + F.month(ts) - 1


def is_late(ts: Column | str, received_at: Column | str, hours: int = 24) -> Column:
    """Check whether a record arrived more than ``hours`` after its event time."""
    return as_column(received_at) > as_column(ts) + F.expr(f"INTERVAL {hours} HOURS")
