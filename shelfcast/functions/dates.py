"""Column expressions for sale dates and calendar months.

Joins and aggregations represent a month as a single integer, the *period*: the number of months
since January of year 0. String representations are derived last, on the smaller result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    make_date,
    octet_length,
    regexp_replace,
    substring,
    when,
    year,
)

_DAY_MONTH_YEAR_PATTERN = r"\A([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z"


def parse_date(text: Column) -> Column:
    """Parse a ``d.m.yyyy`` string. Return null for other formats and invalid calendar dates.

    This runs once per sales row. Nearly all dates are zero-padded and take a fast path that
    slices by byte position, which is several times faster than a regex or a date formatter.
    """
    byte_slice = partial(substring, text.cast("binary"))
    dot, dash = lit(b"."), lit(b"-")
    is_padded = (
        (octet_length(text) == 10)
        & (byte_slice(3, 1) == dot)
        & (byte_slice(6, 1) == dot)
        # The cast below validates the remaining digits, but tolerates a trailing non-digit.
        & byte_slice(2, 1).between(lit(b"0"), lit(b"9"))
    )
    return (
        when(text.endswith("0000"), None)
        .when(
            is_padded,
            concat(
                byte_slice(7, 4), dash, byte_slice(4, 2), dash, byte_slice(1, 2)
            ).cast("string"),
        )
        .when(
            text.rlike(_DAY_MONTH_YEAR_PATTERN),
            regexp_replace(text, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1"),
        )
        .try_cast("date")
    )


def period_of(date: Column) -> Column:
    """Convert a date to its period."""
    return year(date) * 12 + F.month(date) - 1


def year_of(period: Column) -> Column:
    """Return the calendar year of a period."""
    return (period / 12).cast("int")


def month_of(period: Column) -> Column:
    """Return the calendar month of a period, from 1 to 12."""
    return period % 12 + 1


def format_month(month: Column) -> Column:
    """Format a calendar month as ``01`` to ``12``."""
    return lpad(month.cast("string"), 2, "0")


def year_month(period: Column) -> Column:
    """Format a period as ``yyyyMM``."""
    return lpad((year_of(period) * 100 + month_of(period)).cast("string"), 6, "0")


def month_start(period: Column) -> Column:
    """Return the first day of a period."""
    return make_date(year_of(period), month_of(period), lit(1))


def period_columns(period: Column) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``year_month`` of a period, for use with ``withColumns``."""
    return {
        "year": year_of(period),
        "month": format_month(month_of(period)),
        "year_month": year_month(period),
    }
