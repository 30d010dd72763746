"""Rule-based late fees kept beside the payment facts.

Facts change when records are delivered, fees whenever the rules do.  Both are stored in equally
many buckets of ``arrival_seq``: a new version of the fees writes fee columns only, and joining
it to the facts needs no shuffle.  Readers keep the earlier version until the new one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from premiumlake.operators.fees import RULE_FEE_COLUMNS, assess_late_fees_by_rules
from premiumlake.plans.warehouse import Warehouse
from premiumlake.sources.store import (
    current_release, delivered_since, lasting_root, make_current, new_release, read_bucketed, write_bucketed,
)
from premiumlake.sources.tables import fee_rules, staged_payments

KEY = "arrival_seq"


def publish_facts(staged: DataFrame, root: str, buckets: int | None = None) -> None:
    """Store the payment facts under ``root``; ``buckets`` is the session's number of shuffle partitions unless given."""
    spark, folder = staged.sparkSession, new_release(root, "facts")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_bucketed(Warehouse(staged).fact(), f"{folder}/payments", KEY, buckets)
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{folder}/layout")
    make_current(spark, "facts", folder)


def publish_fees(staged: DataFrame, rules: DataFrame, root: str) -> None:
    """Store the fees under ``rules`` as a new version for the current facts, which were built from ``staged``."""
    spark, folder = staged.sparkSession, new_release(root, "fees")
    facts = current_release(spark, root, "facts")[0]
    buckets = spark.read.parquet(f"{facts}/layout").first()["buckets"]
    write_bucketed(assess_late_fees_by_rules(staged, rules), f"{folder}/fees", KEY, buckets)
    spark.createDataFrame([(facts, buckets)], "facts string, buckets int").coalesce(1).write.parquet(f"{folder}/made_for")
    make_current(spark, "fees", folder)


def facts_with_fees(spark: SparkSession, root: str) -> DataFrame:
    """The payment facts with the columns of the current fee version."""
    folder = current_release(spark, root, "fees")[0]
    facts, buckets = spark.read.parquet(f"{folder}/made_for").select("facts", "buckets").first()
    fees = read_bucketed(spark, f"{folder}/fees", KEY, buckets)
    return read_bucketed(spark, f"{facts}/payments", KEY, buckets).join(fees.hint("merge"), KEY)


def assess_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fees under the rules of ``data_dir``, and the facts if records came since; return both joined."""
    staged, root = staged_payments(spark, data_dir), lasting_root(spark, data_dir, "facts-and-fees")
    facts = current_release(spark, root, "facts")
    if facts is None or delivered_since(staged, facts[1]):
        publish_facts(staged, root)
    publish_fees(staged, fee_rules(spark, data_dir), root)
    return facts_with_fees(spark, root)


def assess_late_fees_by_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment: days and months late, the winning rule and its fee, from the stored facts."""
    return assess_fees(spark, data_dir).select(KEY, *RULE_FEE_COLUMNS)
