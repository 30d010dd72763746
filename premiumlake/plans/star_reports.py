"""The seven warehouse reports read from the star schema's own tables.

Payments are summed per customer or policy before they meet a dimension, so the fact table is
never joined on a skewed key.  A customer's region is that of the address in ``dim_customer``,
the customer's first.  Results equal those of the same reports over the staged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premiumlake.functions.text import is_blank
from premiumlake.plans.reports import valid_policy_type

Tables = dict[str, DataFrame]


def customers(star: Tables) -> DataFrame:
    """customer_key, customer_name and the region of each known customer."""
    regions = star["dim_address"].select("address_id", "region")
    known = star["dim_customer"].where(F.col("customer_key").isNotNull())
    return known.join(regions, "address_id", "left").select("customer_key", "customer_name", "region")


def per_customer(star: Tables, *sums: Column) -> DataFrame:
    """``sums`` over each customer's payments, with the customer's name and region."""
    return star["fact_policy_payments"].groupBy("customer_key").agg(*sums).join(customers(star), "customer_key")


def customers_by_region(star: Tables) -> DataFrame:
    found = customers(star).where(~is_blank(F.col("region"))).groupBy("region").agg(F.count(F.lit(1)).alias("customers"))
    return found.orderBy(F.desc("customers"), "region")


def policies_by_type(star: Tables) -> DataFrame:
    valid = star["dim_policy"].where(valid_policy_type(F.col("policy_type")))
    return valid.groupBy("policy_type").agg(F.count(F.lit(1)).alias("policy_count")).orderBy(F.desc("policy_count"), "policy_type")


def premium_by_region(star: Tables) -> DataFrame:
    paid = per_customer(star, F.sum("premium_amt").alias("premium"), F.sum("total_policy_amt").alias("amount"))
    return paid.where(~is_blank(F.col("region"))).groupBy("region").agg(
        F.sum("premium").cast("decimal(28,2)").alias("total_premium"),
        F.sum("amount").cast("decimal(28,2)").alias("total_policy_amount")).orderBy(F.desc("total_premium"), "region")


def late_payments_by_region(star: Tables) -> DataFrame:
    late = star | {"fact_policy_payments": star["fact_policy_payments"].where(F.col("days_delay") > 0)}
    sums = per_customer(late, F.sum("days_delay").alias("days"), F.count(F.lit(1)).alias("n"), F.sum("late_fee_est").alias("fees"))
    return sums.where(~is_blank(F.col("region"))).groupBy("region").agg(
        (F.sum("days").cast("double") / F.sum("n")).alias("avg_delay_days"),
        F.sum("fees").cast("decimal(28,6)").alias("estimated_late_fees")).orderBy(F.desc("avg_delay_days"), "region")


def policies_ending_soon(star: Tables, as_of: str = "2035-06-01") -> DataFrame:
    ends = F.to_date(F.col("policy_end_date_id").cast("string"), "yyyyMMdd")
    start = F.to_date(F.lit(as_of))
    # The bounds as date keys, so that they reach the scan.
    keys = [F.date_format(day, "yyyyMMdd").cast("int") for day in (start, F.add_months(start, 12))]
    ending = star["fact_policy_payments"].where(F.col("policy_end_date_id").between(*keys))
    names = star["dim_policy"].select("policy_id", "policy_name")
    found = ending.select("customer_key", "policy_id", ends.alias("policy_end_date")).join(customers(star), "customer_key").join(names, "policy_id")
    return found.where(~is_blank(F.col("region"))).select(
        "policy_id", "policy_name", "policy_end_date", "customer_name", "region").orderBy("policy_end_date", "policy_id")


def top_customers_by_paid(star: Tables, k: int = 10) -> DataFrame:
    paid = per_customer(star, F.sum("premium_amt_paid_tilldate").alias("paid"))
    named = paid.groupBy("customer_name").agg(F.sum("paid").cast("decimal(28,2)").alias("paid_to_date"))
    return named.where("paid_to_date is not null").orderBy(F.desc("paid_to_date"), F.asc_nulls_first("customer_name")).limit(k)


def punctuality_by_type(star: Tables) -> DataFrame:
    delay = F.col("days_delay")
    per_policy = star["fact_policy_payments"].groupBy("policy_id").agg(
        F.sum(delay).alias("days"), F.count(delay).alias("known"), F.count_if(delay <= 0).alias("early"), F.count(F.lit(1)).alias("n"))
    typed = per_policy.join(star["dim_policy"].select("policy_id", "policy_type"), "policy_id")
    return typed.where(valid_policy_type(F.col("policy_type"))).groupBy("policy_type").agg(
        F.try_divide(F.sum("days").cast("double"), F.sum("known").cast("double")).alias("avg_delay_days"),
        F.sum("early").alias("on_time_or_early"), F.sum("n").alias("total_payments")
    ).orderBy(F.asc_nulls_first("avg_delay_days"), "policy_type")


REPORTS = {
    "customers_by_region": customers_by_region,
    "policies_by_type": policies_by_type,
    "premium_by_region": premium_by_region,
    "late_payments_by_region": late_payments_by_region,
    "policies_ending_soon": policies_ending_soon,
    "top_customers_by_paid": top_customers_by_paid,
    "punctuality_by_type": punctuality_by_type,
}
