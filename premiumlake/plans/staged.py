"""Jobs over the staged canonical records: fees, quality checks, collections and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.functions.dates import days_between, format_date
from premiumlake.functions.hashing import row_hash
from premiumlake.functions.money import late_fee_estimate
from premiumlake.functions.text import is_blank
from premiumlake.operators import approx, collections, dedup, fees, history, quality
from premiumlake.plans.warehouse import publish_fixed_country
from premiumlake.session import new_run_dir
from premiumlake.sources.store import lasting_root, make_current, new_release, publish
from premiumlake.sources.tables import fee_rules, fee_worksheet, staged_payments


def age_at_policy_start(staged: DataFrame) -> DataFrame:
    """Whole 365-day years from birth to policy start, floored toward minus infinity."""
    d = days_between("dob", "policy_start_dt")
    return staged.select("arrival_seq", F.floor(d / F.lit(365)).cast("int").alias("age_at_policy_start"))


def row_hashes(staged: DataFrame) -> DataFrame:
    return staged.select("arrival_seq", row_hash(staged).alias("row_hash"))


def late_fee_method_comparison(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Per own region of late payments: count and totals under the three fee definitions."""
    ruled = fees.with_rule_fees(staged, rules)
    late = ruled.where((F.col("late_days") > 0) & ~is_blank(F.col("region")))
    return (
        late.select("region", "late_fee_amount", late_fee_estimate("premium_amt", F.col("late_days")).alias("late_fee_est"),
                    fees.monthly_fee(F.col("premium_amt"), F.col("months_late")).alias("late_fee"))
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("late_payments"),
            F.sum("late_fee_est").cast("decimal(28,6)").alias("fee_estimate_total"),
            F.sum("late_fee").cast("decimal(28,2)").alias("fee_monthly_total"),
            F.sum("late_fee_amount").cast("decimal(28,2)").alias("fee_rules_total"),
        )
    )


def late_fee_method_comparison_by_customer_region(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """The same comparison per region of each customer's first record.

    Fees are summed per customer in the pass that picks the first region.
    """
    ruled = fees.with_rule_fees(staged.where(F.col("customer_id").isNotNull()), rules)
    late = F.col("late_days") > 0
    per_customer = ruled.groupBy("customer_id").agg(
        F.min_by("region", "arrival_seq").alias("region"), F.count_if(late).alias("n"),
        F.sum(F.when(late, late_fee_estimate("premium_amt", F.col("late_days")))).alias("estimate"),
        F.sum(F.when(late, fees.monthly_fee(F.col("premium_amt"), F.col("months_late")))).alias("monthly"),
        F.sum(F.when(late, F.col("late_fee_amount"))).alias("ruled"))
    return per_customer.where(~is_blank(F.col("region")) & (F.col("n") > 0)).groupBy("region").agg(
        F.sum("n").alias("late_payments"),
        F.sum("estimate").cast("decimal(28,6)").alias("fee_estimate_total"),
        F.sum("monthly").cast("decimal(28,2)").alias("fee_monthly_total"),
        F.sum("ruled").cast("decimal(28,2)").alias("fee_rules_total"))


def export_canonical_by_day(staged: DataFrame, root: str, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Write the staged records as CSV text, one output per batch day (NULL as 'unknown').

    Dates use ``date_format`` with zero-padded fields, premiums exactly two decimals.  The export
    becomes the current one under ``root``, in place of earlier ones, once it is complete.  A day
    is written by as few tasks as its size needs.  Returns the rendered key columns.
    """
    target = new_release(root, "export")
    rendered = staged.select(
        "*",
        F.coalesce(F.col("detected_day").cast("string"), F.lit("unknown")).alias("_day"),
        format_date("dob", date_format).alias("dob_text"),
        format_date("next_premium_dt", date_format).alias("next_premium_text"),
        format_date("actual_premium_paid_dt", date_format).alias("paid_text"),
        F.col("premium_amt").cast("decimal(38,2)").cast("string").alias("premium_text"),
    )
    out_cols = [c for c in staged.columns if c not in ("dob", "next_premium_dt", "actual_premium_paid_dt", "premium_amt", "detected_day")]
    (
        rendered.select(*out_cols, "dob_text", "next_premium_text", "paid_text", "premium_text", F.col("_day").alias("detected_day"))
        .hint("rebalance", F.col("detected_day")).write.option("header", True).partitionBy("detected_day").csv(target)
    )
    make_current(staged.sparkSession, "export", target)
    return rendered.select("arrival_seq", "detected_day", "dob_text", "next_premium_text", "paid_text", "premium_text")


def estimated_late_fees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fees.estimated_late_fees(staged_payments(spark, data_dir))


def monthly_late_fees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fees.monthly_late_fees(staged_payments(spark, data_dir))


def fee_rule_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fees.fee_rule_usage(fees.assess_late_fees_by_rules(staged_payments(spark, data_dir), fee_rules(spark, data_dir)))


def late_fee_method_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_fee_method_comparison(staged_payments(spark, data_dir), fee_rules(spark, data_dir))


def late_fee_method_comparison_by_customer_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_fee_method_comparison_by_customer_region(staged_payments(spark, data_dir), fee_rules(spark, data_dir))


def load_fee_rules_worksheet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the worksheet's (months_late, rate) pairs and store them as the late_fee_rules table."""
    rules = fees.load_fee_rules_worksheet(fee_worksheet(spark, data_dir))
    return publish({"late_fee_rules": rules}, lasting_root(spark, data_dir, "fee-rules"), "fee-rules")["late_fee_rules"]


def worksheet_fee_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fees.worksheet_fee_check(fee_worksheet(spark, data_dir))


def flag_missing_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the issues table (only when there are issues) and return the issue rows."""
    staged = staged_payments(spark, data_dir)
    issues = quality.flag_missing_keys(staged, keep=staged.columns)
    target = new_run_dir(spark, "issues")
    if issues.limit(1).count() > 0:
        issues.write.mode("overwrite").parquet(target)
        return spark.read.parquet(target).select("arrival_seq", "issue")
    return issues.select("arrival_seq", "issue")


def standardize_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = quality.standardize_summary(staged_payments(spark, data_dir))
    target = new_run_dir(spark, "standardize-summary")
    summary.coalesce(1).write.mode("overwrite").json(target)
    return spark.read.schema(summary.schema).json(target)


def missing_keys_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_keys_by_day(staged_payments(spark, data_dir))


def fix_country_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country-fixed staged table (preferred by later stages) and return its labels."""
    return publish_fixed_country(spark, data_dir).select("arrival_seq", "country")


def age_at_policy_start_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_at_policy_start(staged_payments(spark, data_dir))


def row_hash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_hashes(staged_payments(spark, data_dir))


def drop_exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.drop_exact_duplicates(staged_payments(spark, data_dir))


def policy_attribute_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.policy_attribute_conflicts(staged_payments(spark, data_dir))


def region_movers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.region_movers(staged_payments(spark, data_dir))


def namesake_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.namesake_customers(staged_payments(spark, data_dir))


def unpaid_premiums_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collections.unpaid_premiums_as_of(staged_payments(spark, data_dir))


def monthly_collection_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collections.monthly_collection_summary(staged_payments(spark, data_dir))


def portfolio_by_segment_and_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collections.portfolio_by_segment_and_type(staged_payments(spark, data_dir))


def customer_attribute_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_attribute_changes(staged_payments(spark, data_dir))


def approx_customers_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_customers_by_region(staged_payments(spark, data_dir))


def approx_delay_quantiles_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_delay_quantiles_by_type(staged_payments(spark, data_dir))


def approx_top_policies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_policies(staged_payments(spark, data_dir))


def sampled_late_payment_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sampled_late_payment_audit(staged_payments(spark, data_dir))


def export_canonical_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_canonical_by_day(staged_payments(spark, data_dir), lasting_root(spark, data_dir, "export"))


def customer_identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from premiumlake.operators.identity import customer_identity_clusters

    return customer_identity_clusters(staged_payments(spark, data_dir))


def late_payment_risk_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every instalment from a model trained on the earlier batch days."""
    from premiumlake.operators.risk import train_and_score

    scores, _ = train_and_score(staged_payments(spark, data_dir))
    return scores
