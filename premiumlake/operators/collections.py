"""Collections views: unpaid instalments, monthly collection and the segment-by-type portfolio."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premiumlake.functions.text import is_blank


def unpaid_premiums_as_of(staged: DataFrame, as_of: dt.date | str = "2026-03-31") -> DataFrame:
    """Per customer: instalments with no paid record and due on or before ``as_of``.

    An instalment is a distinct (customer_id, policy_id, next_premium_dt); its premium is taken
    from its earliest record, so repeated records never count twice.
    """
    cutoff = F.to_date(F.lit(str(as_of)))
    keys = ["customer_id", "policy_id", "next_premium_dt"]
    instalments = (
        staged.where(F.col("customer_id").isNotNull() & F.col("policy_id").isNotNull()
                     & F.col("next_premium_dt").isNotNull() & (F.col("next_premium_dt") <= cutoff))
        .groupBy(*keys)
        .agg(F.count("actual_premium_paid_dt").alias("_paid"), F.min_by("premium_amt", "arrival_seq").alias("premium"))
        .where(F.col("_paid") == 0)
    )
    return instalments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("unpaid_instalments"),
        F.sum("premium").cast("decimal(28,2)").alias("unpaid_premium"),
        F.min("next_premium_dt").alias("oldest_due"),
    )


def monthly_collection_summary(staged: DataFrame) -> DataFrame:
    """Per due month: payments, paid on time, paid late, unpaid and premium due."""
    due, paid = F.col("next_premium_dt"), F.col("actual_premium_paid_dt")
    return (
        staged.where(due.isNotNull())
        .groupBy(F.trunc(due, "month").alias("due_month"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(paid <= due).alias("paid_on_time"),
            F.count_if(paid > due).alias("paid_late"),
            F.count_if(paid.isNull()).alias("unpaid"),
            F.sum("premium_amt").cast("decimal(28,2)").alias("premium_due"),
        )
    )


def portfolio_by_segment_and_type(staged: DataFrame) -> DataFrame:
    """Per (first-record segment, first-record policy type): customers, policies and premium.

    Records are first reduced to one row per (customer, policy) pair map-side, so the joins to
    the customer and policy firsts run over pairs, not over every payment.
    """
    rows = staged.where(F.col("customer_id").isNotNull() & F.col("policy_id").isNotNull())
    pairs = rows.groupBy("customer_id", "policy_id").agg(F.sum("premium_amt").alias("premium"))
    segments = staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min_by("customer_segment", "arrival_seq").alias("customer_segment")
    )
    types = staged.where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(
        F.min_by("policy_type", "arrival_seq").alias("policy_type")
    )
    typed = types.where(~is_blank(F.col("policy_type")) & ~F.col("policy_type").contains("1900"))
    return (
        pairs.join(segments, "customer_id").join(typed, "policy_id")
        .groupBy("customer_segment", "policy_type")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("policy_id").alias("policies"),
            F.sum("premium").cast("decimal(28,2)").alias("total_premium"),
        )
    )
