"""The star schema: dim_date, dim_address, dim_customer, dim_policy and fact_policy_payments.

All five tables are built from the country-fixed staged records.  Dates never need a lookup
join: a date key is the date written as yyyyMMdd.  Addresses get dense ids in order of first
appearance, which keeps every existing id stable when later records arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.functions.dates import calendar_attributes, date_id, days_between
from premiumlake.functions.money import late_fee_estimate
from premiumlake.operators.country import fix_country
from premiumlake.operators.firsts import first_row_per_key
from premiumlake.operators.keys import number_by_order
from premiumlake.schema import ADDRESS_PARTS, DATE_COLUMNS
from premiumlake.sources.store import current_release, lasting_root, publish
from premiumlake.sources.tables import staged_payments, written_once

WAREHOUSE_TABLES = ["dim_date", "dim_address", "dim_customer", "dim_policy", "fact_policy_payments"]

FACT_DATE_KEYS = [
    ("effective_start_dt", "effective_start_date_id"),
    ("effective_end_dt", "effective_end_date_id"),
    ("policy_start_dt", "policy_start_date_id"),
    ("policy_end_dt", "policy_end_date_id"),
    ("next_premium_dt", "next_premium_date_id"),
    ("actual_premium_paid_dt", "actual_premium_paid_date_id"),
]


def blank_filled_address(df: DataFrame) -> list:
    """The five address parts with NULL parts as '' (so partial addresses still get a key)."""
    return [F.coalesce(F.col(p), F.lit("")).alias(p) for p in ADDRESS_PARTS]


def build_dim_date(staged: DataFrame) -> DataFrame:
    """One row per distinct non-NULL date among the seven date columns, with calendar attributes."""
    dates = (
        staged.select(F.explode(F.array(*[F.col(c) for c in DATE_COLUMNS])).alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )
    return dates.select("full_date", *calendar_attributes("full_date"))


def build_dim_address(staged: DataFrame) -> DataFrame:
    """Distinct blank-filled addresses numbered 1..N by the smallest arrival_seq they occur at."""
    firsts = staged.select(*blank_filled_address(staged), "arrival_seq").groupBy(*ADDRESS_PARTS).agg(
        F.min("arrival_seq").alias("_first_seq")
    )
    numbered = number_by_order(firsts, "_first_seq", "address_id")
    return numbered.select("address_id", *ADDRESS_PARTS)


def with_address_id(df: DataFrame, dim_address: DataFrame) -> DataFrame:
    keyed = df.select("*", *[F.coalesce(F.col(p), F.lit("")).alias(f"_a_{p}") for p in ADDRESS_PARTS])
    dim = dim_address.select("address_id", *[F.col(p).alias(f"_a_{p}") for p in ADDRESS_PARTS])
    return keyed.join(dim, [f"_a_{p}" for p in ADDRESS_PARTS], "left").drop(*[f"_a_{p}" for p in ADDRESS_PARTS])


def build_dim_customer(staged: DataFrame, dim_address: DataFrame) -> DataFrame:
    """Each customer_id's earliest record, with its birth-date key and address id."""
    first = first_row_per_key(
        staged, ["customer_id"],
        ["customer_name", "customer_segment", "marital_status", "gender", "dob", *ADDRESS_PARTS],
    )
    with_addr = with_address_id(first, dim_address)
    return with_addr.select(
        F.col("customer_id").alias("customer_key"),
        "customer_name", "customer_segment", "marital_status", "gender",
        date_id("dob").alias("dob_id"),
        "address_id",
    )


def build_dim_policy(staged: DataFrame) -> DataFrame:
    """Each policy_id's earliest record's product attributes."""
    return first_row_per_key(
        staged, ["policy_id"],
        ["policy_name", "policy_type_id", "policy_type", "policy_type_desc", "policy_term"],
    ).drop("arrival_seq")


def build_fact(staged: DataFrame, dim_address: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every staged record with date keys, measures, delay, pro-rata fee estimate and address id.

    ``extra`` names further columns of ``staged`` to keep.
    """
    delay = days_between("next_premium_dt", "actual_premium_paid_dt").cast("int")
    base = staged.select(
        "arrival_seq",
        F.col("customer_id").alias("customer_key"),
        "policy_id",
        *[date_id(src).alias(dst) for src, dst in FACT_DATE_KEYS],
        "premium_amt", "total_policy_amt", "premium_amt_paid_tilldate",
        delay.alias("days_delay"),
        late_fee_estimate("premium_amt", delay).alias("late_fee_est"),
        *(extra or []),
        *ADDRESS_PARTS,
    )
    return with_address_id(base, dim_address).drop(*ADDRESS_PARTS)


class Warehouse:
    """The five tables built from one staged DataFrame (country fix applied first)."""

    def __init__(self, staged: DataFrame, country_fixed: bool = False):
        self.staged = staged if country_fixed else fix_country(staged)

    def dim_date(self) -> DataFrame:
        return build_dim_date(self.staged)

    def dim_address(self) -> DataFrame:
        if not hasattr(self, "_dim_address"):
            self._dim_address = build_dim_address(self.staged)
        return self._dim_address

    def dim_customer(self) -> DataFrame:
        return build_dim_customer(self.staged, self.dim_address())

    def dim_policy(self) -> DataFrame:
        return build_dim_policy(self.staged)

    def fact(self, extra: list[str] | None = None) -> DataFrame:
        return build_fact(self.staged, self.dim_address(), extra)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date(),
            "dim_address": self.dim_address(),
            "dim_customer": self.dim_customer(),
            "dim_policy": self.dim_policy(),
            "fact_policy_payments": self.fact(),
        }


DIMENSION_KEYS = {
    "dim_date": ["date_id"],
    "dim_address": ["address_id"],
    "dim_customer": ["customer_key"],
    "dim_policy": ["policy_id"],
}


def check_unique_keys(tables: dict[str, DataFrame]) -> None:
    """Fail when a dimension key, or the five parts of an address, repeat."""
    checks = dict(DIMENSION_KEYS)
    checks["dim_address#parts"] = ADDRESS_PARTS
    for name, keys in checks.items():
        table = tables.get(name.split("#")[0])
        if table is None:
            continue
        dupes = table.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
        if dupes:
            raise ValueError(f"{name}: key {keys} repeats, e.g. {dupes[0].asDict()}")


def publish_release(tables: dict[str, DataFrame], root: str, name: str) -> dict[str, DataFrame]:
    """Write warehouse tables as release ``name``, check the dimension keys, then make it current."""
    return publish(tables, root, name, check_unique_keys)


def write_tables_jdbc(tables: dict[str, DataFrame], url: str, properties: dict | None = None) -> None:
    """Optionally copy each table to an external SQL database, replacing it."""
    for name, df in tables.items():
        df.write.mode("overwrite").jdbc(url, name, properties=properties or {})


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name and row_count of each table, in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def publish_fixed_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged records with one country label, for later stages to read."""
    tables = {"staged_payments": fix_country(staged_payments(spark, data_dir))}
    return publish(tables, lasting_root(spark, data_dir, "country-fixed"), "country-fixed")["staged_payments"]


def read_staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, bool]:
    """The staged records, and whether they are the published copy with one country label.

    The copy is preferred unless the records have been delivered anew since.
    """
    staged = staged_payments(spark, data_dir)
    fixed = current_release(spark, lasting_root(spark, data_dir, "country-fixed"))
    if fixed is None or fixed[1] < staged.select(F.max("_metadata.file_modification_time")).first()[0]:
        return staged, False
    return spark.read.parquet(f"{fixed[0]}/staged_payments"), True


def build_star_warehouse(spark: SparkSession, staged: DataFrame, root: str, country_fixed: bool = False,
                         jdbc_url: str | None = None) -> dict[str, DataFrame]:
    """Build and check the five tables and make them the current warehouse under ``root``.

    Five builders read the staged records.  Records not yet stored with one country label are
    written once first, so that each builder reads only its own columns.
    """
    if not country_fixed:
        staged = written_once(fix_country(staged), "staged")
    written = publish_release(Warehouse(staged, country_fixed=True).tables(), root, "warehouse")
    if jdbc_url:
        write_tables_jdbc(written, jdbc_url)
    return written


def dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(staged_payments(spark, data_dir)).dim_date()


def dim_address_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(staged_payments(spark, data_dir)).dim_address()


def dim_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(staged_payments(spark, data_dir)).dim_customer()


def dim_policy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(staged_payments(spark, data_dir)).dim_policy()


def fact_policy_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(staged_payments(spark, data_dir)).fact()


def build_star_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the warehouse of ``data_dir``; returns each table's row count."""
    staged, fixed = read_staged(spark, data_dir)
    return table_counts(build_star_warehouse(spark, staged, lasting_root(spark, data_dir, "warehouse"), fixed))
