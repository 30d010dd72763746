"""One record per person, and payments without identities for analysts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.functions.text import normalize_gender, trim_ws
from premiumlake.operators.identity import customer_identity_clusters
from premiumlake.plans.reports import delay_col
from premiumlake.sources.store import lasting_root, publish
from premiumlake.sources.tables import staged_payments, written_once

DETAILS = ["customer_name", "customer_segment", "marital_status", "gender", "dob"]
PLACE = ["region", "state_or_province", "city", "postal_code"]


def _usable(name: str) -> Column:
    return F.coalesce(trim_ws(F.col(name).cast("string")) != "", F.lit(False))


def customer_master_records(staged: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per person the latest usable value of each detail, and the latest whole place.

    ``clusters`` names the person (cluster_id) of every customer id.  Records are reduced to one
    row per customer first, so a customer with very many of them costs no more than others.
    """
    whole = F.lit(True)
    for name in PLACE:
        whole = whole & _usable(name)
    latest = {name: F.max(F.when(_usable(name), F.struct("arrival_seq", name))).alias(name) for name in DETAILS}
    # A whole place is preferred to a later one with gaps.
    latest["place"] = F.max(F.struct(whole.alias("whole"), "arrival_seq", *PLACE)).alias("place")
    customers = staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("records"), *latest.values())
    persons = customers.join(clusters.select("customer_id", "cluster_id"), "customer_id").groupBy("cluster_id").agg(
        F.sort_array(F.collect_list("customer_id")).alias("member_ids"), F.sum("records").alias("records"),
        *[F.max(name).alias(name) for name in latest])
    return persons.select(F.col("cluster_id").alias("master_id"), "member_ids", "records", *[f"{name}.{name}" for name in DETAILS],
                          *[f"place.{name}" for name in PLACE])


def deidentified_payments(staged: DataFrame, k: int = 5) -> DataFrame:
    """Payments with a token in place of the customer, and only traits that at least ``k`` customers share.

    Traits are those of a customer's first record.  Tokens are drawn at random for every release, so
    neither an id nor an earlier release leads to them; the table that links them to ids is an
    intermediate one and no part of the result.
    """
    region = trim_ws("region")
    traits = F.struct(normalize_gender("gender").alias("gender"), F.when(region != "", region).alias("region"),
                      (F.floor(F.year("dob") / 10) * 10).cast("int").alias("birth_decade"))
    customers = staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min_by(traits, "arrival_seq").alias("traits"))
    common = customers.groupBy("traits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).select("traits")
    people = written_once(customers.join(common, "traits").select("customer_id", "traits", F.uuid().alias("person")), "people")
    return staged.join(people, "customer_id").select(
        "person", "traits.*", "policy_type", "premium_amt", F.trunc("next_premium_dt", "month").alias("due_month"),
        delay_col().alias("days_delay"))


def customer_master_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the master records and the table from every customer id to its master; return the former."""
    staged = staged_payments(spark, data_dir)
    clusters = written_once(customer_identity_clusters(staged), "clusters")
    tables = {"masters": customer_master_records(staged, clusters),
              "customer_to_master": clusters.select("customer_id", F.col("cluster_id").alias("master_id"))}
    return publish(tables, lasting_root(spark, data_dir, "customer-masters"), "customer-masters")["masters"]


def publish_deidentified_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payments without identities in a folder of their own."""
    payments = deidentified_payments(staged_payments(spark, data_dir))
    return publish({"payments": payments}, lasting_root(spark, data_dir, "deidentified"), "deidentified")["payments"]
