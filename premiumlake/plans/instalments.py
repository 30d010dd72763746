"""Views that count each premium instalment once, and the premium still to come.

An instalment is a customer, a policy and a due date.  Its records arrive repeatedly and are
revised; the one that arrived last counts.  That record is picked by an aggregation that is
combined map-side, so a customer with very many records costs no more than others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from premiumlake.operators.collections import unpaid_premiums_as_of
from premiumlake.plans.fee_versions import assess_fees
from premiumlake.plans.reports import first_of, valid_policy_type
from premiumlake.sources.tables import staged_payments

INSTALMENT = ["customer_id", "policy_id", "next_premium_dt"]
AS_OF = "2026-03-31"


def several_values(name: str) -> Column:
    """Whether the group's rows differ in this column; NULL counts as a value."""
    some_null = (F.count(name) > 0) & (F.count(name) < F.count(F.lit(1)))
    return F.coalesce(F.min(name) < F.max(name), F.lit(False)) | some_null


def instalment_ledger(staged: DataFrame) -> DataFrame:
    """One row per instalment: its latest premium and paid date, and whether they were revised."""
    latest = F.max_by(F.struct("premium_amt", "actual_premium_paid_dt"), "arrival_seq").alias("latest")
    revised = several_values("premium_amt") | several_values("actual_premium_paid_dt")
    return staged.dropna(subset=INSTALMENT).groupBy(*INSTALMENT).agg(
        F.count(F.lit(1)).alias("records"), latest, revised.alias("revised")
    ).select(*INSTALMENT, "records", "latest.*", "revised")


def contracts_with_due_dates(staged: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """The latest record of each customer's policy, with the due dates left after ``as_of``.

    Instalments follow the next due date at the policy's term until the policy ends.
    """
    used = ["next_premium_dt", "actual_premium_paid_dt", "policy_end_dt", "policy_term", "premium_amt", "premium_amt_paid_tilldate"]
    latest = staged.dropna(subset=["customer_id", "policy_id"]).groupBy("customer_id", "policy_id").agg(
        F.max_by(F.struct(*used), "arrival_seq").alias("latest")).select("customer_id", "policy_id", "latest.*")
    term = F.lower("policy_term")
    months = F.when(term == "quarterly", 3).when(term == "half yearly", 6).when(term == "yearly", 12)
    first = F.when(F.col("actual_premium_paid_dt").isNull(), 0).otherwise(1)
    last = F.ceil(F.months_between("policy_end_dt", "next_premium_dt") / months).cast("int")
    due = F.transform(F.sequence(first, F.greatest(first, last)), lambda k: F.add_months("next_premium_dt", k * months))
    left = F.filter(due, lambda day: (day > F.to_date(F.lit(str(as_of)))) & (day <= F.col("policy_end_dt")))
    return latest.withColumn("due_dates", F.when(last.isNotNull(), left).otherwise(F.array().cast("array<date>")))


def customer_lifetime_value(staged: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Per customer: premiums paid to date, unpaid instalments, and premium expected until the policies end."""
    expected = F.sum(F.col("premium_amt") * F.size("due_dates")).cast("decimal(28,2)")
    value = contracts_with_due_dates(staged, as_of).groupBy("customer_id").agg(
        F.sum("premium_amt_paid_tilldate").cast("decimal(28,2)").alias("paid_to_date"),
        F.coalesce(expected, F.lit(0).cast("decimal(28,2)")).alias("expected_remaining_premium"))
    unpaid = unpaid_premiums_as_of(staged, as_of).select("customer_id", "unpaid_instalments")
    return value.join(unpaid, "customer_id", "left").select(
        "customer_id", "paid_to_date", F.coalesce("unpaid_instalments", F.lit(0)).alias("outstanding_instalments"),
        "expected_remaining_premium")


def premium_income_forecast(staged: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Instalments and premium falling due in each month after ``as_of``."""
    due = contracts_with_due_dates(staged, as_of).select("premium_amt", F.explode("due_dates").alias("due"))
    return due.groupBy(F.trunc("due", "month").alias("due_month")).agg(
        F.count(F.lit(1)).alias("instalments"), F.sum("premium_amt").cast("decimal(28,2)").alias("expected_premium"))


def customer_late_fee_statements(fact: DataFrame) -> DataFrame:
    """Per customer with late instalments: how many, their fees and the longest delay.

    ``fact`` is the payment fact table with the rule fees written to it.
    """
    instalment = ["customer_key", "policy_id", "next_premium_date_id"]
    latest = fact.dropna(subset=instalment).groupBy(*instalment).agg(
        F.max_by(F.struct("late_days", "late_fee_amount"), "arrival_seq").alias("latest"))
    return latest.where("latest.late_days > 0").groupBy(F.col("customer_key").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("late_instalments"),
        F.sum("latest.late_fee_amount").cast("decimal(28,2)").alias("late_fees"),
        F.max("latest.late_days").alias("longest_delay_days"))


def payment_delay_curve(staged: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Per policy type: the share of instalments still unpaid so many days after the due date.

    Instalments that are open at ``as_of`` count as unpaid for as long as they have been due
    (Kaplan-Meier estimate).  Days without a payment have no row.
    """
    today = F.to_date(F.lit(str(as_of)))
    paid = F.coalesce(F.col("actual_premium_paid_dt") <= today, F.lit(False))
    days = F.greatest(F.datediff(F.when(paid, F.col("actual_premium_paid_dt")).otherwise(today), "next_premium_dt"), F.lit(0))
    due = instalment_ledger(staged).where(F.col("next_premium_dt") <= today)
    counts = due.groupBy("policy_id", days.alias("days_after_due")).agg(
        F.count(F.lit(1)).alias("due"), F.count_if(paid).alias("paid"))
    types = staged.groupBy("policy_id").agg(first_of("policy_type")).where(valid_policy_type(F.col("policy_type")))
    per_day = counts.join(types, "policy_id").groupBy("policy_type", "days_after_due").agg(
        F.sum("due").alias("due"), F.sum("paid").alias("paid"))
    # One row for each day of delay and type is left.
    by_day = Window.partitionBy("policy_type").orderBy("days_after_due")
    later, earlier = by_day.rowsBetween(0, Window.unboundedFollowing), by_day.rowsBetween(Window.unboundedPreceding, 0)
    at_risk = per_day.where("due > 0").withColumn("at_risk", F.sum("due").over(later))
    return at_risk.withColumn("share_unpaid", F.product(1 - F.col("paid") / F.col("at_risk")).over(earlier)).where("paid > 0").select(
        "policy_type", "days_after_due", "at_risk", "paid", "share_unpaid")


def instalment_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return instalment_ledger(staged_payments(spark, data_dir))


def customer_lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_lifetime_value(staged_payments(spark, data_dir))


def premium_income_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return premium_income_forecast(staged_payments(spark, data_dir))


def customer_late_fee_statements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rule fees beside the fact table, then state them per customer from there."""
    return customer_late_fee_statements(assess_fees(spark, data_dir))


def payment_delay_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_delay_curve(staged_payments(spark, data_dir))
