"""Data-quality checks and summaries over staged records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premiumlake.functions.text import is_blank

ISSUE_MISSING_CUSTOMER = "missing_customer_id"
ISSUE_MISSING_POLICY = "missing_policy_id"


def flag_missing_keys(staged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One issue row per record and missing business key (two rows when both are missing).

    Blank text is not missing, only NULL.  The records themselves stay in the main output.
    """
    issues = F.array_compact(
        F.array(
            F.when(F.col("customer_id").isNull(), F.lit(ISSUE_MISSING_CUSTOMER)),
            F.when(F.col("policy_id").isNull(), F.lit(ISSUE_MISSING_POLICY)),
        )
    )
    cols = keep if keep is not None else ["arrival_seq"]
    return (
        staged.where(F.col("customer_id").isNull() | F.col("policy_id").isNull())
        .select(*cols, F.explode(issues).alias("issue"))
    )


def standardize_summary(staged: DataFrame) -> DataFrame:
    """rows_in, rows_out and rows missing each business key, in one aggregation."""
    n = F.count(F.lit(1))
    return staged.agg(
        n.alias("rows_in"),
        n.alias("rows_out"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer_id"),
        F.count_if(F.col("policy_id").isNull()).alias("missing_policy_id"),
    )


def missing_keys_by_day(staged: DataFrame) -> DataFrame:
    """Records and missing keys per (detected_day, region), NULLs as their own groups."""
    cid, pid = F.col("customer_id").isNull(), F.col("policy_id").isNull()
    return staged.groupBy("detected_day", "region").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(cid).alias("missing_customer_id"),
        F.count_if(pid).alias("missing_policy_id"),
        F.count_if(cid & pid).alias("missing_both"),
    )


POLICY_ATTRIBUTES = ["policy_name", "policy_type_id", "policy_type", "policy_type_desc", "policy_term"]


def policy_attribute_conflicts(staged: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Policy codes whose records disagree on an attribute, with the value the dimension keeps.

    The records are unpivoted to (policy_id, attribute, value), pre-aggregated per distinct value
    (map-side, so the hot policy is cheap), then counted per attribute.  NULL counts as a value.
    """
    attrs = attributes or POLICY_ATTRIBUTES
    long = staged.where(F.col("policy_id").isNotNull()).select(
        "policy_id", "arrival_seq",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attrs])).alias("_kv"),
    ).select("policy_id", "arrival_seq", "_kv.attribute", "_kv.value")
    per_value = long.groupBy("policy_id", "attribute", "value").agg(F.min("arrival_seq").alias("_seq"))
    return (
        per_value.groupBy("policy_id", "attribute")
        .agg(F.count(F.lit(1)).alias("distinct_values"), F.min_by("value", "_seq").alias("first_value"))
        .where(F.col("distinct_values") >= 2)
    )


def region_movers(staged: DataFrame) -> DataFrame:
    """Customers seen in two or more regions: region count, first and latest region, rows elsewhere."""
    rows = staged.where(F.col("customer_id").isNotNull() & ~is_blank(F.col("region")))
    per_region = rows.groupBy("customer_id", "region").agg(
        F.count(F.lit(1)).alias("_n"), F.min("arrival_seq").alias("_first"), F.max("arrival_seq").alias("_last")
    )
    per_customer = per_region.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("regions"),
        F.min_by("region", "_first").alias("first_region"),
        F.max_by("region", "_last").alias("last_region"),
        F.sum("_n").alias("_total"),
        F.min_by("_n", "_first").alias("_in_first"),
    )
    return per_customer.where(F.col("regions") >= 2).select(
        "customer_id", "regions", "first_region", "last_region",
        (F.col("_total") - F.col("_in_first")).cast("bigint").alias("payments_elsewhere"),
    )


def namesake_customers(staged: DataFrame) -> DataFrame:
    """Names held by two or more customer ids (each id named by its first record)."""
    per_customer = staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min_by("customer_name", "arrival_seq").alias("customer_name")
    )
    return (
        per_customer.where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(F.count(F.lit(1)).alias("customer_ids"), F.array_sort(F.collect_list("customer_id")).alias("ids"))
        .where(F.col("customer_ids") >= 2)
    )
