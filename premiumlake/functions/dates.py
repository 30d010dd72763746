"""Date parsing, date keys, calendar attributes and lateness in days and months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from premiumlake.functions.text import col_of

# Accepted shapes of date text, tried in this order; each must match the whole text.
#   month/day/year with one- or two-digit month and day and a four-digit year
#   yyyy-MM-dd
#   yyyy-MM-dd HH:mm:ss (the date part is kept)
#   dd-MM-yyyy
# The year 0000 is no year.
_MDY = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"
_ISO = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
_ISO_TIME = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_DMY = r"^\d{2}-\d{2}-(?!0000)\d{4}\z"


def parse_date(c: Column | str) -> Column:
    """Parse date text in one of the accepted shapes; invalid text or dates give NULL.

    The text is brought into the order year, month, day, whose cast is much cheaper than a
    parser with a pattern; the shape checks keep the cast from accepting anything else.
    """
    s = col_of(c)
    is_time = F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    ordered = (
        F.when(s.rlike(_MDY), F.concat(F.right(s, F.lit(4)), F.lit("-"), F.translate(F.substring_index(s, "/", 2), "/", "-")))
        .when(s.rlike(_ISO), s)
        .when(s.rlike(_ISO_TIME), F.when(is_time, F.left(s, F.lit(10))))
        .when(s.rlike(_DMY), F.concat(F.right(s, F.lit(4)), F.substring(s, 3, 4), F.left(s, F.lit(2))))
    )
    return ordered.try_cast("date")


def date_id(c: Column | str) -> Column:
    """Integer date key yyyyMMdd; NULL stays NULL."""
    d = col_of(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(col_of(end), col_of(start))


def whole_months_late(due: Column | str, paid: Column | str) -> Column:
    """Whole calendar months from due to paid, never below 0; NULL if either is NULL.

    The month difference, less one when the paid day of month is below the due day of month,
    unless both dates are the last days of their months.
    """
    due, paid = col_of(due), col_of(paid)
    diff = (F.year(paid) * 12 + F.month(paid)) - (F.year(due) * 12 + F.month(due))
    both_month_ends = (paid == F.last_day(paid)) & (due == F.last_day(due))
    short = (F.dayofmonth(paid) < F.dayofmonth(due)) & ~both_month_ends
    months = diff - F.when(short, 1).otherwise(0)
    return F.when(months < 0, F.lit(0)).otherwise(months).cast("int")


def calendar_attributes(c: Column | str) -> list[Column]:
    """date_id, year, quarter, month, day, English weekday name and ISO week of a date."""
    d = col_of(c)
    return [
        date_id(d).alias("date_id"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).cast("int").alias("weekofyear"),
    ]


def format_date(c: Column | str, fmt: str) -> Column:
    """Render a date with zero-padded fields in one of the export formats."""
    allowed = {"yyyy-MM-dd", "MM/dd/yyyy", "dd-MM-yyyy"}
    if fmt not in allowed:
        raise ValueError(f"date format must be one of {sorted(allowed)}")
    return F.date_format(col_of(c), fmt)
