"""The seven warehouse reports and related portfolio views.

The reports credit a payment to its customer's *first* address and a policy's *first* type.
Instead of joining every fact row to a customer or policy table (a shuffle of the whole fact
table on a skewed key), each report first aggregates the facts per customer or per policy in the
same pass that picks the first record with ``min_by``.  That aggregation is combined map-side,
so a customer or policy holding a third of all rows costs one partial row per task; the second
grouping, by region or type, then runs over one row per customer or policy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.functions.dates import days_between
from premiumlake.functions.money import late_fee_estimate
from premiumlake.functions.text import is_blank
from premiumlake.operators.firsts import customer_firsts, policy_firsts
from premiumlake.sources.tables import staged_payments

SEQ = "arrival_seq"


def first_of(name: str) -> Column:
    """The column's value on the group's earliest record."""
    return F.min_by(F.col(name), F.col(SEQ)).alias(name)


def valid_policy_type(c: Column) -> Column:
    """Not NULL, not only spaces and no '1900' (junk product types)."""
    return ~is_blank(c) & ~c.contains("1900")


def delay_col() -> Column:
    return days_between("next_premium_dt", "actual_premium_paid_dt").cast("int")


def customers_by_region(staged: DataFrame) -> DataFrame:
    """Distinct customers per region of each customer's first record."""
    per_customer = staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(first_of("region"))
    return (
        per_customer.where(~is_blank(F.col("region")))
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), F.asc("region"))
    )


def policies_by_type(staged: DataFrame) -> DataFrame:
    """Policies per valid type of each policy's first record (NULL policy id is one policy)."""
    per_policy = staged.groupBy("policy_id").agg(first_of("policy_type"))
    return (
        per_policy.where(valid_policy_type(F.col("policy_type")))
        .groupBy("policy_type")
        .agg(F.count(F.lit(1)).alias("policy_count"))
        .orderBy(F.desc("policy_count"), F.asc("policy_type"))
    )


def premium_by_region(staged: DataFrame) -> DataFrame:
    """Premium and policy amount of all payments per region of the customer's first record."""
    per_customer = staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        first_of("region"),
        F.sum("premium_amt").alias("premium"),
        F.sum("total_policy_amt").alias("policy_amount"),
    )
    return (
        per_customer.where(~is_blank(F.col("region")))
        .groupBy("region")
        .agg(
            F.sum("premium").cast("decimal(28,2)").alias("total_premium"),
            F.sum("policy_amount").cast("decimal(28,2)").alias("total_policy_amount"),
        )
        .orderBy(F.desc("total_premium"), F.asc("region"))
    )


def late_payments_by_region(staged: DataFrame) -> DataFrame:
    """Mean delay and total pro-rata fee of late payments per region of the customer's first record."""
    delay = delay_col()
    late = delay > 0
    per_customer = staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        first_of("region"),
        F.sum(F.when(late, delay)).alias("delay_sum"),
        F.count(F.when(late, F.lit(1))).alias("late_n"),
        F.sum(F.when(late, late_fee_estimate("premium_amt", delay))).alias("fee_sum"),
    )
    return (
        per_customer.where(~is_blank(F.col("region")) & (F.col("late_n") > 0))
        .groupBy("region")
        .agg(
            (F.sum("delay_sum").cast("double") / F.sum("late_n").cast("double")).alias("avg_delay_days"),
            F.sum("fee_sum").cast("decimal(28,6)").alias("estimated_late_fees"),
        )
        .orderBy(F.desc("avg_delay_days"), F.asc("region"))
    )


def policies_ending_soon(staged: DataFrame, as_of: dt.date | str = "2035-06-01") -> DataFrame:
    """Every record whose policy ends within a year of ``as_of``, with first-record names and region."""
    start = F.to_date(F.lit(str(as_of)))
    end = F.add_months(start, 12)
    ending = staged.where(
        F.col("policy_end_dt").between(start, end)
        & F.col("policy_id").isNotNull()
        & F.col("customer_id").isNotNull()
    ).select("policy_id", "customer_id", F.col("policy_end_dt").alias("policy_end_date"))
    customers = customer_firsts(staged, ["customer_name", "region"]).where(~is_blank(F.col("region")))
    policies = policy_firsts(staged, ["policy_name"])
    return (
        ending.join(customers.select("customer_id", "customer_name", "region"), "customer_id")
        .join(policies.select("policy_id", "policy_name"), "policy_id")
        .select("policy_id", "policy_name", "policy_end_date", "customer_name", "region")
        .orderBy("policy_end_date", "policy_id")
    )


def top_customers_by_paid(staged: DataFrame, k: int = 10) -> DataFrame:
    """The k customer names with the largest paid-to-date totals, namesakes merged."""
    per_customer = staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        first_of("customer_name"), F.sum("premium_amt_paid_tilldate").alias("paid")
    )
    return (
        per_customer.groupBy("customer_name")
        .agg(F.sum("paid").cast("decimal(28,2)").alias("paid_to_date"))
        .where(F.col("paid_to_date").isNotNull())
        .orderBy(F.desc("paid_to_date"), F.asc_nulls_first("customer_name"))
        .limit(k)
    )


def punctuality_by_type(staged: DataFrame) -> DataFrame:
    """Per valid type of the policy's first record: mean delay, on-time-or-early and all payments."""
    delay = delay_col()
    per_policy = staged.where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(
        first_of("policy_type"),
        F.sum(delay.cast("long")).alias("delay_sum"),
        F.count(delay).alias("delay_n"),
        F.count(F.when(delay <= 0, F.lit(1))).alias("early_n"),
        F.count(F.lit(1)).alias("rows_n"),
    )
    return (
        per_policy.where(valid_policy_type(F.col("policy_type")))
        .groupBy("policy_type")
        .agg(
            F.sum("delay_sum").alias("_sum"),
            F.sum("delay_n").alias("_n"),
            F.sum("early_n").cast("bigint").alias("on_time_or_early"),
            F.sum("rows_n").cast("bigint").alias("total_payments"),
        )
        .select(
            "policy_type",
            F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n").cast("double")).alias("avg_delay_days"),
            "on_time_or_early",
            "total_payments",
        )
        .orderBy(F.asc_nulls_first("avg_delay_days"), F.asc("policy_type"))
    )


REPORTS = {
    "customers_by_region": customers_by_region,
    "policies_by_type": policies_by_type,
    "premium_by_region": premium_by_region,
    "late_payments_by_region": late_payments_by_region,
    "policies_ending_soon": policies_ending_soon,
    "top_customers_by_paid": top_customers_by_paid,
    "punctuality_by_type": punctuality_by_type,
}


def customers_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_by_region(staged_payments(spark, data_dir))


def policies_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return policies_by_type(staged_payments(spark, data_dir))


def premium_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return premium_by_region(staged_payments(spark, data_dir))


def late_payments_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_payments_by_region(staged_payments(spark, data_dir))


def policies_ending_soon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return policies_ending_soon(staged_payments(spark, data_dir))


def top_customers_by_paid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers_by_paid(staged_payments(spark, data_dir))


def punctuality_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality_by_type(staged_payments(spark, data_dir))
