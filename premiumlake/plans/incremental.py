"""Incremental loads: one batch day of extracts into the master raw table, and staged batches
merged into the star warehouse with stable keys.

A day's rows become current once they are complete; a merged batch overwrites its own partition.
So rerunning a day or a batch replaces exactly its own output, and a run stopped midway is simply
run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.functions.dates import date_id
from premiumlake.operators.country import fix_country
from premiumlake.operators.firsts import first_row_per_key
from premiumlake.operators.keys import number_by_order
from premiumlake.plans.ingest import INGEST_COLUMNS
from premiumlake.plans.warehouse import (
    WAREHOUSE_TABLES, Warehouse, blank_filled_address, build_dim_date, build_fact, table_counts,
    with_address_id,
)
from premiumlake.schema import ADDRESS_PARTS
from premiumlake.session import path_exists
from premiumlake.sources.extracts import ingest_long, parse_extracts, path_lineage
from premiumlake.sources.store import (
    current_release, current_releases, delivered_since, lasting_root, make_current, new_release,
)
from premiumlake.sources.tables import extract_lines, staged_payments, write_by_day


LINES_BY_DAY = "source_file string, line_no int, line string, detected_day string"
MASTER_SCHEMA = ("source_file string, line_no int, column_name string, value string, region string, "
                 "batch_date string, load string, detected_day string")


def lines_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract lines stored by batch day, so that loading a day reads no other.

    They are stored anew when lines were delivered since.
    """
    lines, root = extract_lines(spark, data_dir), lasting_root(spark, data_dir, "lines-by-day")
    current = current_release(spark, root)
    if current is None or delivered_since(lines, current[1]):
        folder = new_release(root, "lines")
        by_day = path_lineage(lines).select("source_file", F.col("line_no").cast("int"), "line", "detected_day")
        write_by_day(by_day.hint("rebalance", F.col("detected_day")), folder)
        make_current(spark, "lines", folder)
        current = current_release(spark, root)
    return spark.read.schema(LINES_BY_DAY).parquet(current[0])


def load_days(lines: DataFrame, days: list[str], master: str) -> None:
    """Replace the master's rows of ``days`` with the ingest of those days' files.

    The rows are written apart from earlier loads and become current once they are complete, for
    all of ``days`` at once; other days are left alone.  A load that stops midway is run again.
    """
    by_day = lines if "detected_day" in lines.columns else path_lineage(lines)
    rows = ingest_long(parse_extracts(by_day.where(F.col("detected_day").isin(days))))
    load = new_release(master, "load")
    write_by_day(rows, f"{master}/rows/load={load.rpartition('/')[2]}")
    make_current(lines.sparkSession, days, load)


def read_master(spark: SparkSession, master: str) -> DataFrame:
    """All ingested rows: for each day, those of its last load."""
    own = [f"{load}/{day}" for day, load in current_releases(spark, master).items()]
    rows = spark.read.schema(MASTER_SCHEMA).parquet(f"{master}/rows")
    return rows.where(F.concat_ws("/", "load", "detected_day").isin(own)).select(*INGEST_COLUMNS)


def day_labels(lines: DataFrame) -> list[str]:
    """The distinct batch-day labels of lines stored by day (a few dozen values)."""
    return sorted(r[0] for r in lines.select("detected_day").distinct().collect())


def load_day_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every day label present into the lasting master table and return it."""
    lines, master = lines_by_day(spark, data_dir), lasting_root(spark, data_dir, "raw-master")
    load_days(lines, day_labels(lines), master)
    return read_master(spark, master)


def _read_batches(spark: SparkSession, path: str, below: int) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    prior = spark.read.parquet(path).where(F.col("merge_batch") < below).drop("merge_batch")
    return prior if prior.limit(1).count() else None


def merge_batch(spark: SparkSession, batch: DataFrame, batch_no: int, target: str) -> None:
    """Merge one batch of staged records (later arrival_seq than all earlier batches).

    New dates, addresses, customers and policies are inserted with the values of their first
    record in the batch; addresses continue the id sequence; facts are appended.  Everything
    is written under ``merge_batch=<batch_no>``, so merging the batch again changes nothing.
    """
    batch = fix_country(batch).checkpoint(eager=True)
    prior = {t: _read_batches(spark, f"{target}/{t}", batch_no) for t in WAREHOUSE_TABLES}

    dates = build_dim_date(batch)
    if prior["dim_date"] is not None:
        dates = dates.join(prior["dim_date"].select("date_id"), "date_id", "left_anti")

    addr_first = batch.select(*blank_filled_address(batch), "arrival_seq").groupBy(*ADDRESS_PARTS).agg(
        F.min("arrival_seq").alias("_first_seq")
    )
    offset = 0
    if prior["dim_address"] is not None:
        addr_first = addr_first.join(prior["dim_address"].select(*ADDRESS_PARTS), ADDRESS_PARTS, "left_anti")
        offset = prior["dim_address"].agg(F.coalesce(F.max("address_id"), F.lit(0))).collect()[0][0]
    new_addresses = number_by_order(addr_first, "_first_seq", "address_id").select(
        (F.col("address_id") + F.lit(offset)).alias("address_id"), *ADDRESS_PARTS
    ).checkpoint(eager=True)
    all_addresses = new_addresses if prior["dim_address"] is None else prior["dim_address"].unionByName(new_addresses)

    customers = Warehouse(batch, country_fixed=True)
    first_cust = first_row_per_key(
        batch, ["customer_id"],
        ["customer_name", "customer_segment", "marital_status", "gender", "dob", *ADDRESS_PARTS],
    )
    new_customers = with_address_id(first_cust, all_addresses).select(
        F.col("customer_id").alias("customer_key"), "customer_name", "customer_segment", "marital_status",
        "gender", date_id("dob").alias("dob_id"), "address_id",
    )
    if prior["dim_customer"] is not None:
        old = prior["dim_customer"].select(F.col("customer_key").alias("_k"))
        new_customers = new_customers.join(old, new_customers["customer_key"].eqNullSafe(old["_k"]), "left_anti")

    new_policies = customers.dim_policy()
    if prior["dim_policy"] is not None:
        old = prior["dim_policy"].select(F.col("policy_id").alias("_k"))
        new_policies = new_policies.join(old, new_policies["policy_id"].eqNullSafe(old["_k"]), "left_anti")

    facts = build_fact(batch, all_addresses)
    outputs = {"dim_date": dates, "dim_address": new_addresses, "dim_customer": new_customers,
               "dim_policy": new_policies, "fact_policy_payments": facts}
    for name, df in outputs.items():
        df.withColumn("merge_batch", F.lit(batch_no)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("merge_batch").parquet(f"{target}/{name}")


def merged_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(f"{target}/{t}").drop("merge_batch") for t in WAREHOUSE_TABLES}


def seq_ranges(staged: DataFrame, batches: int) -> list[tuple[int, int]]:
    bounds = staged.agg(F.min("arrival_seq"), F.max("arrival_seq")).collect()[0]
    lo, hi = int(bounds[0]), int(bounds[1])
    step = (hi - lo) // batches + 1
    return [(lo + i * step, lo + (i + 1) * step) for i in range(batches)]


def merge_in_batches(staged: DataFrame, target: str, batches: int = 4) -> DataFrame:
    """Merge the staged records in consecutive arrival_seq batches; return the table counts.

    Each batch is noted once it is merged, so a run that was stopped goes on with the one it was at.
    """
    spark = staged.sparkSession
    merged = current_releases(spark, target)
    for n, (lo, hi) in enumerate(seq_ranges(staged, batches)):
        if f"batch-{n}" not in merged:
            merge_batch(spark, staged.where((F.col("arrival_seq") >= lo) & (F.col("arrival_seq") < hi)), n, target)
            make_current(spark, f"batch-{n}", f"{target}/{n}")
    return table_counts(merged_tables(spark, target))


def incremental_warehouse_merge_job(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Merge the records as last delivered into a lasting warehouse of their own."""
    staged = staged_payments(spark, data_dir)
    delivered = staged.select(F.max("_metadata.file_modification_time")).first()[0]
    root = lasting_root(spark, data_dir, "warehouse-merge")
    return merge_in_batches(staged, f"{root}/{delivered:%Y%m%d%H%M%S%f}-in-{batches}", batches)
