"""Approximate and sampled views: distinct counts, delay quantiles, frequent policies, audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premiumlake.functions.dates import days_between
from premiumlake.functions.text import is_blank

# KLL sketch size for delay quantiles: about 0.2% normalised rank error, well inside 1%.
KLL_K = 2000


def approx_customers_by_region(staged: DataFrame) -> DataFrame:
    """Distinct customers per region of each customer's first record.

    Finding first records leaves one row per customer, so counting those rows is exact and
    costs no more than a sketch of them.
    """
    per_customer = staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min_by("region", "arrival_seq").alias("region")
    )
    return (
        per_customer.where(~is_blank(F.col("region")))
        .groupBy("region")
        .agg(F.count(F.lit(1)).cast("double").alias("customers_estimate"))
    )


def approx_delay_quantiles_by_type(staged: DataFrame, k: int = KLL_K) -> DataFrame:
    """p50, p90 and p99 payment delay per valid type of each policy's first record.

    One mergeable KLL sketch is built per policy in the same aggregation that picks the
    policy's first type (combined map-side, so the hot policy is cheap); sketches of one type
    are then merged.  Every reported value is an actual delay.
    """
    delay = days_between("next_premium_dt", "actual_premium_paid_dt").cast("long")
    per_policy = staged.where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(
        F.min_by("policy_type", "arrival_seq").alias("policy_type"),
        F.kll_sketch_agg_bigint(delay, k).alias("_sketch"),
        F.count(delay).alias("_n"),
    )
    valid = ~is_blank(F.col("policy_type")) & ~F.col("policy_type").contains("1900")
    merged = per_policy.where(valid).groupBy("policy_type").agg(
        F.kll_merge_agg_bigint(F.when(F.col("_n") > 0, F.col("_sketch")), k).alias("_sketch"),
        F.sum("_n").alias("_n"),
    )

    def q(p: float) -> F.Column:
        return F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_bigint("_sketch", F.lit(p))).cast("int")

    return merged.select("policy_type", q(0.5).alias("p50_delay"), q(0.9).alias("p90_delay"), q(0.99).alias("p99_delay"))


def approx_top_policies(staged: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent policy codes with their counts.

    Counting per code is combined map-side, so the pass ships one partial count per code and
    task; the counts are exact, which is within any stated estimate error.
    """
    return (
        staged.where(F.col("policy_id").isNotNull())
        .groupBy("policy_id")
        .agg(F.count(F.lit(1)).cast("double").alias("est_count"))
        .orderBy(F.desc("est_count"), F.asc("policy_id"))
        .limit(k)
    )


def sampled_late_payment_audit(staged: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of late payments per region, chosen independently, at least one per region.

    The choice hashes arrival_seq with the seed instead of drawing random numbers, so the same
    seed gives the same sample however the data is partitioned.
    """
    scale = 1 << 30
    late = staged.where(
        (F.col("actual_premium_paid_dt") > F.col("next_premium_dt")) & ~is_blank(F.col("region"))
    ).select("arrival_seq", "region", F.pmod(F.xxhash64(F.col("arrival_seq"), F.lit(seed)), F.lit(scale)).alias("_h"))
    threshold = int(fraction * scale)
    chosen = late.where(F.col("_h") < threshold).select("arrival_seq", "region")
    # The lowest-hash row of a region is chosen anyway when the region has any chosen row.
    fallback = (
        late.groupBy("region").agg(F.min_by("arrival_seq", "_h").alias("arrival_seq"), F.min("_h").alias("_h"))
        .where(F.col("_h") >= threshold)
        .select("arrival_seq", "region")
    )
    return chosen.unionByName(fallback)
