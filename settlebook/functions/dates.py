"""Date expressions for platform payout schedules and calendar periods."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

FRIDAY = 4


def batch_date(day: str) -> Column:
    """Return a sale's batch date: the sale date, with weekends rolled back to Friday."""
    return expr(f"date_sub({day}, greatest(weekday({day}) - {FRIDAY}, 0))")


def due_date(day: str) -> Column:
    """Return the due date of a sale or batch: the next day, or Monday for Friday through Sunday."""
    return expr(
        f"date_add({day}, if(weekday({day}) < {FRIDAY}, 1, 7 - weekday({day})))"
    )


def month_start(column: str) -> Column:
    """Truncate a date or local timestamp to the first day of its month."""
    return expr(f"trunc(date({column}), 'month')")


def week_start(column: str) -> Column:
    """Truncate a date or local timestamp to the Monday that starts its week."""
    return expr(f"trunc(date({column}), 'week')")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, which is independent of the session time zone."""
    return expr(f"timestamp_ntz '{value.isoformat()}'")
