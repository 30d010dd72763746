"""First record per key in arrival order.

Spark keeps no row order, so "first" is always the smallest value of an explicit order column
(``arrival_seq``).  ``min_by`` is a partial aggregate, so a hot key is combined map-side and never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = "arrival_seq"


def first_row_per_key(df: DataFrame, keys: list[str], columns: list[str] | None = None,
                      order: str = ORDER) -> DataFrame:
    """One row per key (NULL counts as one key): the listed columns of the earliest row."""
    columns = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    if order not in columns:
        columns = columns + [order]
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])


def customer_firsts(staged: DataFrame, columns: list[str]) -> DataFrame:
    """Each non-NULL customer_id with the listed columns of its earliest record."""
    return first_row_per_key(staged.where(F.col("customer_id").isNotNull()), ["customer_id"], columns)


def policy_firsts(staged: DataFrame, columns: list[str]) -> DataFrame:
    """Each non-NULL policy_id with the listed columns of its earliest record."""
    return first_row_per_key(staged.where(F.col("policy_id").isNotNull()), ["policy_id"], columns)
