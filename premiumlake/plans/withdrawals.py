"""Take a batch day found to be wrong back out of the warehouse.

Only customers and policies with a record of that day are built again; the others, and all other
facts, are taken over from the current release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.operators.country import fix_country
from premiumlake.plans.releases import compare_releases, read_release
from premiumlake.plans.warehouse import (
    Warehouse, blank_filled_address, build_dim_customer, build_dim_date, build_dim_policy, publish_release,
)
from premiumlake.schema import ADDRESS_PARTS
from premiumlake.sources.store import lasting_root
from premiumlake.sources.tables import staged_payments


def without_day(tables: dict[str, DataFrame], staged: DataFrame, day: int) -> dict[str, DataFrame]:
    """The warehouse ``tables`` of ``staged`` as if the records of ``day`` had never come; addresses keep their ids."""
    staged = fix_country(staged)
    that_day = F.col("detected_day").eqNullSafe(day)
    gone, left = staged.where(that_day), staged.where(~that_day)

    def touched(rows: DataFrame, key: str, column: str, how: str) -> DataFrame:
        keys = gone.select(F.col(column).alias("_touched")).distinct()
        return rows.join(keys, F.col(key).eqNullSafe(F.col("_touched")), how)

    customers = build_dim_customer(touched(left, "customer_id", "customer_id", "left_semi"), tables["dim_address"])
    policies = build_dim_policy(touched(left, "policy_id", "policy_id", "left_semi"))
    used = left.select(*blank_filled_address(left)).distinct()
    return {
        "dim_date": build_dim_date(left),
        "dim_address": tables["dim_address"].join(used, ADDRESS_PARTS, "left_semi"),
        "dim_customer": touched(tables["dim_customer"], "customer_key", "customer_id", "left_anti").unionByName(customers),
        "dim_policy": touched(tables["dim_policy"], "policy_id", "policy_id", "left_anti").unionByName(policies),
        "fact_policy_payments": tables["fact_policy_payments"].join(gone.select("arrival_seq"), "arrival_seq", "left_anti"),
    }


def withdraw_day(staged: DataFrame, day: int, root: str) -> DataFrame:
    """Withdraw ``day`` from the current warehouse under ``root``; per table: rows removed, changed and unchanged.

    The corrected warehouse becomes current once it is complete and its keys are checked.
    Withdrawing a day again changes nothing.
    """
    before = read_release(staged.sparkSession, root)
    after = publish_release(without_day(before, staged, day), root, f"without-day-{day}")
    return compare_releases(before, after).drop("added")


def withdraw_batch_day_job(spark: SparkSession, data_dir: str, day: int = 7) -> DataFrame:
    """Publish a warehouse of all records apart from the current one, and withdraw ``day`` from it."""
    staged, root = staged_payments(spark, data_dir), lasting_root(spark, data_dir, "withdrawals")
    publish_release(Warehouse(staged).tables(), root, "all-days")
    return withdraw_day(staged, day, root)
