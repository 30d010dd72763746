"""Load the stored Parquet tables of a data folder, and keep intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from premiumlake.session import new_run_dir

# Files that a task writes at a time; each holds its last rows in memory.
OPEN_DAYS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that Spark knows its size."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_day(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``df`` as Parquet in one folder per detected_day.

    A task keeps a file open for each of its first days, so rows are not sorted by day first: that
    sort would spill all of them to disk.  Only the rows of further days are sorted.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_DAYS)
    try:
        df.write.mode(mode).partitionBy("detected_day").parquet(path)
    finally:
        conf.set(name, before)


def staged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical payment records, one per customer payment on a policy in one extract."""
    return read_table(spark, data_dir, "staged_payments")


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract files as one row per physical line: source_file, line_no, line."""
    return read_table(spark, data_dir, "extract_lines")


def file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries of extract files: arrival_id, source_file, arrived_at."""
    return read_table(spark, data_dir, "file_arrivals")


def fee_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-fee rules by region and lateness slab."""
    return read_table(spark, data_dir, "fee_rules")


def fee_worksheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late-fee worksheet as numbered text lines."""
    return read_table(spark, data_dir, "fee_worksheet")
