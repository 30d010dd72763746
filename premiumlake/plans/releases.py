"""Read releases of the warehouse and compare them before users switch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.plans.warehouse import DIMENSION_KEYS, Warehouse, publish_release
from premiumlake.schema import ADDRESS_PARTS
from premiumlake.sources.store import lasting_root, read_published
from premiumlake.sources.tables import staged_payments

RELEASE_KEYS = {**DIMENSION_KEYS, "dim_address": ADDRESS_PARTS, "fact_policy_payments": ["arrival_seq"]}


def read_release(spark: SparkSession, root: str, name: str | None = None,
                 tables: list[str] | None = None) -> dict[str, DataFrame]:
    """The tables (default: all five) of release ``name``, or of the one published last."""
    return read_published(spark, root, tables or list(RELEASE_KEYS), name)


def with_addresses(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables with each address_id replaced by the address it stands for."""
    addresses = tables["dim_address"]
    plain = {name: table.join(addresses, "address_id", "left").drop("address_id") if "address_id" in table.columns else table
             for name, table in tables.items() if name != "dim_address"}
    return plain | {"dim_address": addresses.drop("address_id")}


def compare_releases(earlier: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows added, removed, changed and unchanged, matched by key.

    Equal rows are merged first, so a key that is left with two rows has changed.
    """
    before, after = with_addresses(earlier), with_addresses(later)
    counts = []
    for name, keys in RELEASE_KEYS.items():
        columns = before[name].columns
        both = before[name].withColumn("_in", F.lit(1)).unionByName(after[name].withColumn("_in", F.lit(2)))
        rows = both.groupBy(*columns).agg(F.bit_or("_in").alias("_in"))
        found = rows.groupBy(*keys).agg(F.bit_or("_in").alias("_in"), F.count(F.lit(1)).alias("_rows"))
        counts.append(found.agg(
            F.count_if(F.col("_in") == 2).alias("added"), F.count_if(F.col("_in") == 1).alias("removed"),
            F.count_if((F.col("_in") == 3) & (F.col("_rows") > 1)).alias("changed"),
            F.count_if((F.col("_in") == 3) & (F.col("_rows") == 1)).alias("unchanged"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


def compare_warehouse_releases_job(spark: SparkSession, data_dir: str, last_day: int = 14) -> DataFrame:
    """Publish the warehouse as of ``last_day`` and then the full one, and compare the two."""
    staged, root = staged_payments(spark, data_dir), lasting_root(spark, data_dir, "releases")
    earlier = publish_release(Warehouse(staged.where(F.col("detected_day") <= last_day)).tables(), root, f"day-{last_day}")
    return compare_releases(earlier, publish_release(Warehouse(staged).tables(), root, "all-days"))
