"""Billing period and load time expressions, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, call_function, day, expr, lit, shiftright

# A billing month closes at 00:00 UTC on this day of the following month.
CLOSING_DAY = 16


def month_number(date_expr: str = "billing_month") -> Column:
    """Return a sequential month index, for computing differences between months."""
    return expr(f"year({date_expr}) * 12 + month({date_expr}) - 1")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
    )


def utc_midnight(date_expr: str) -> Column:
    """Return the timestamp at 00:00 UTC on the given date."""
    return expr(f"timestamp_seconds(unix_date({date_expr}) * 86400L)")


def is_late_arriving() -> Column:
    """Check if a raw row was loaded after its billing month closed; null if the month is null."""
    closing_date = expr(f"date_add(add_months(billing_month, 1), {CLOSING_DAY - 1})")
    return utc_day("loaded_at") >= closing_date


def is_billed_in_years(first_year: int, last_year: int | None = None) -> Column:
    """Check if the billing month is in the given years, using a range for predicate pushdown."""
    last_day = date(last_year or first_year, 12, 31)
    return expr(
        f"billing_month BETWEEN DATE '{date(first_year, 1, 1)}' AND DATE '{last_day}'"
    )


def month_period() -> Column:
    """Return the 64-month bucket (``period``) that contains a row's billing month.

    Each day of the month gets a separate bucket, so distinct dates never map to the same bit.
    """
    return (shiftright(month_number(), 6) * 32 + day("billing_month")).alias("period")


def month_bitmask_agg() -> Column:
    """Aggregate the rows of one :func:`month_period` into a bitmask with one bit per month."""
    bit_index = month_number().bitwiseAND(63)
    return bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
