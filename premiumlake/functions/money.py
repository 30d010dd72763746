"""Money parsing and late-fee arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from premiumlake.functions.text import col_of, trim_ws
from premiumlake.schema import MONEY, FEE_ESTIMATE

_PLAIN_NUMBER = r"^[+-]?\d+(\.\d+)?$"


def parse_amount(c: Column | str) -> Column:
    """Money text to decimal(18,2): drop ',' and '$', trim, read a plain decimal number.

    The value is rounded half up to cents.  Anything else ('(5)', 'NaN', '5d', overflow) is NULL.
    """
    s = trim_ws(F.translate(col_of(c), ",$", ""))
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast(MONEY))


def late_fee_estimate(premium: Column | str, days_delay: Column | str) -> Column:
    """Pro-rata fee: premium x 2.5% per 30 days late = premium x late days / 1200, to 6 decimals.

    NULL when the premium is NULL; 0 when the delay is NULL or not positive.  Uncapped.
    """
    late_days = F.greatest(F.coalesce(col_of(days_delay), F.lit(0)), F.lit(0))
    exact = col_of(premium) * late_days.cast("decimal(10,0)") / F.lit(1200).cast("decimal(4,0)")
    return F.round(exact, 6).cast(FEE_ESTIMATE)


def cents(c: Column) -> Column:
    """Round half up to cents as decimal(18,2)."""
    return F.round(c, 2).cast(MONEY)
