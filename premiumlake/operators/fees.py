"""Three late-fee definitions: pro-rata estimate, whole-month rate and a rule table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premiumlake.functions.dates import days_between, whole_months_late
from premiumlake.functions.money import cents, late_fee_estimate
from premiumlake.schema import MONEY, RATE

# Whole-month rule: 0.5% of the premium per whole calendar month late.
MONTHLY_RATE = "0.005"
RULE_FEE_COLUMNS = ["late_days", "months_late", "rule_id", "flat_fee", "pct_fee", "late_fee_amount"]


def with_delay(staged: DataFrame) -> DataFrame:
    """Add days_delay: signed days from due date to paid date."""
    return staged.withColumn("days_delay", days_between("next_premium_dt", "actual_premium_paid_dt").cast("int"))


def estimated_late_fees(staged: DataFrame) -> DataFrame:
    """arrival_seq, days_delay and the pro-rata estimate (2.5% per 30 days late) of each record."""
    delay = days_between("next_premium_dt", "actual_premium_paid_dt").cast("int")
    return staged.select(
        "arrival_seq",
        delay.alias("days_delay"),
        late_fee_estimate("premium_amt", delay).alias("late_fee_est"),
    )


def monthly_fee(premium: Column, months: Column, monthly_rate: str = MONTHLY_RATE) -> Column:
    """The premium's share for whole months late, in cents."""
    return cents(premium * (F.lit(monthly_rate).cast(RATE) * months).cast(RATE))


def monthly_late_fees(staged: DataFrame, monthly_rate: str = MONTHLY_RATE) -> DataFrame:
    """arrival_seq, months_late, rate, late_fee and amount_due under the whole-month rule."""
    months = whole_months_late("next_premium_dt", "actual_premium_paid_dt")
    rate = (F.lit(monthly_rate).cast(RATE) * months).cast(RATE)
    fee = monthly_fee(F.col("premium_amt"), months, monthly_rate)
    return staged.select(
        "arrival_seq",
        months.alias("months_late"),
        rate.alias("rate"),
        fee.alias("late_fee"),
        (F.col("premium_amt") + fee).cast(MONEY).alias("amount_due"),
    )


def winning_rules(cases: DataFrame, rules: DataFrame) -> DataFrame:
    """region, late_days, months_late and the winning rule of each distinct late case.

    Rules without a region are matched under a key of their own, beside the case's region.
    """
    any_region = "\u0000any"
    keyed = rules.withColumn("key", F.coalesce("region", F.lit(any_region))).drop("region")
    slabs = ((F.col("min_days").isNull() | (F.col("late_days") >= F.col("min_days")))
             & (F.col("max_days").isNull() | (F.col("late_days") <= F.col("max_days")))
             & (F.col("min_months").isNull() | (F.col("months_late") >= F.col("min_months")))
             & (F.col("max_months").isNull() | (F.col("months_late") <= F.col("max_months"))))
    tried = cases.withColumn("key", F.explode(F.array_compact(F.array("region", F.lit(any_region))))).join(keyed, "key")
    rule = F.struct(F.col("rule_id").cast("int").alias("rule_id"), F.col("flat_fee").cast(MONEY).alias("flat_fee"),
                    F.col("pct_fee").cast(RATE).alias("pct_fee"))
    best = tried.where(slabs).groupBy("region", "late_days", "months_late").agg(
        F.min_by(rule, F.struct("priority", "rule_id")).alias("rule"))
    return best.select("region", "late_days", "months_late", "rule.*")


def with_rule_fees(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """``staged`` with late_days, months_late, the winning rule's columns and late_fee_amount.

    A rule matches a late payment (late_days > 0) when its region is NULL or equals the record's
    region and both lateness measures lie in its inclusive slabs; the lowest priority wins, then
    the lowest rule_id.  The fee is flat_fee + premium x pct_fee in cents, 0 when not late or
    unmatched.  Rules are matched once per distinct region and lateness, not once per payment.
    """
    payments = staged.withColumns({
        "late_days": days_between("next_premium_dt", "actual_premium_paid_dt").cast("int"),
        "months_late": whole_months_late("next_premium_dt", "actual_premium_paid_dt"),
    })
    cases = payments.where("late_days > 0").select("region", "late_days", "months_late").distinct()
    won = winning_rules(cases, rules).toDF("_region", "_days", "_months", "rule_id", "flat_fee", "pct_fee")
    matched = payments.join(won, F.col("region").eqNullSafe(F.col("_region")) & (F.col("late_days") == F.col("_days"))
                            & F.col("months_late").eqNullSafe(F.col("_months")), "left").drop("_region", "_days", "_months")
    fee = F.when(F.col("rule_id").isNull(), F.lit(0).cast(MONEY)).otherwise(
        cents(F.col("flat_fee") + F.col("premium_amt") * F.col("pct_fee")))
    return matched.withColumn("late_fee_amount", fee)


def assess_late_fees_by_rules(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Per record: late_days, months_late, the winning rule and late_fee_amount."""
    return with_rule_fees(staged, rules).select("arrival_seq", *RULE_FEE_COLUMNS)


def fee_rule_usage(assessed: DataFrame) -> DataFrame:
    """Per winning rule (NULL for unmatched late payments): count and total fee."""
    return (
        assessed.where(F.col("late_days") > 0)
        .groupBy("rule_id")
        .agg(F.count(F.lit(1)).alias("late_payments"), F.sum("late_fee_amount").cast("decimal(28,2)").alias("total_fee"))
    )


def worksheet_examples(worksheet: DataFrame) -> DataFrame:
    """Worked-example lines of the fee worksheet split into their 15 positional fields.

    Lines 1 and 2 are a banner and a header.  An example is a later line whose 12th field
    (months late) is an integer.
    """
    fields = F.split(F.col("line"), ",", -1)
    return (
        worksheet.where(F.col("line_no") > 2)
        .select("line_no", *[F.trim(F.get(fields, i - 1)).alias(f"f{i}") for i in range(1, 16)])
        .where(F.col("f12").rlike(r"^[+-]?\d+$"))
    )


def load_fee_rules_worksheet(worksheet: DataFrame) -> DataFrame:
    """Distinct (months_late, rate) pairs of the worksheet's examples."""
    ex = worksheet_examples(worksheet)
    return ex.select(
        F.col("f12").cast("int").alias("months_late"),
        F.col("f13").try_cast(RATE).alias("rate"),
    ).distinct()


def worksheet_fee_check(worksheet: DataFrame, monthly_rate: str = MONTHLY_RATE) -> DataFrame:
    """Recompute each worked example with the whole-month rule and compare with the sheet."""
    ex = worksheet_examples(worksheet)
    premium = F.col("f5").try_cast(MONEY)
    due = F.try_to_date(F.col("f9"), "MM/dd/yyyy")
    paid = F.try_to_date(F.col("f10"), "MM/dd/yyyy")
    months = whole_months_late(due, paid)
    fee = cents(premium * (F.lit(monthly_rate).cast(RATE) * months))
    given_fee = F.col("f14").try_cast(MONEY)
    given_amount = F.col("f15").try_cast(MONEY)
    out = ex.select(
        "line_no",
        months.alias("months_computed"),
        fee.alias("fee_computed"),
        given_fee.alias("fee_given"),
        given_amount.alias("amount_given"),
        F.col("f12").cast("int").alias("_months_given"),
        premium.alias("_premium"),
    )
    matches = (
        (F.col("months_computed") == F.col("_months_given"))
        & (F.col("fee_computed") == F.col("fee_given"))
        & ((F.col("_premium") + F.col("fee_computed")) == F.col("amount_given"))
    )
    return out.select(
        "line_no", "months_computed", "fee_computed", "fee_given", "amount_given",
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )
