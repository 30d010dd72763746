"""Removing repeated records while keeping the earliest arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premiumlake.schema import CANONICAL_COLUMNS


def drop_exact_duplicates(staged: DataFrame, order: str = "arrival_seq") -> DataFrame:
    """Keep the earliest of rows equal in every column but the order column (NULL equals NULL).

    Grouping treats NULLs as equal and is combined map-side, so even a group of copies holding
    a third of the table is reduced before the shuffle.
    """
    keys = [c for c in staged.columns if c != order]
    return staged.groupBy(*keys).agg(F.min(order).alias(order)).select(order)


def drop_cross_day_duplicates(staged: DataFrame, business_columns: list[str] | None = None,
                              order: str = "arrival_seq") -> DataFrame:
    """Keep the earliest of rows equal in the business columns, ignoring lineage; count the copies."""
    keys = business_columns or CANONICAL_COLUMNS
    return staged.groupBy(*keys).agg(F.min(order).alias(order), F.count(F.lit(1)).alias("copies")).select(
        order, "copies"
    )


def keep_first_of_groups(staged: DataFrame, survivors: DataFrame, order: str = "arrival_seq") -> DataFrame:
    """The full rows whose order value is among ``survivors`` (a semi join on the order column)."""
    return staged.join(survivors.select(order), order, "left_semi")
