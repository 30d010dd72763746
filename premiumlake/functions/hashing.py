"""Record fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Identifying payment fields hashed, in order.
ROW_HASH_FIELDS = [
    "customer_id",
    "policy_id",
    "policy_type",
    "premium_amt",
    "region",
    "next_premium_dt",
    "actual_premium_paid_dt",
]


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        c = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, T.DecimalType):
        c = c.cast("decimal(38,2)").cast("string")
    else:
        c = c.cast("string")
    return F.coalesce(c, F.lit(""))


def row_hash(df: DataFrame, fields: list[str] | None = None) -> Column:
    """Lower-case hex MD5 of the present fields joined by '||'; NULL fields count as ''."""
    names = [f for f in (fields or ROW_HASH_FIELDS) if f in df.columns] or list(df.columns)
    return F.md5(F.concat_ws("||", *[_as_text(df, n) for n in names]))
