"""All seven warehouse reports in one job, from one build of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.plans.star_reports import REPORTS
from premiumlake.plans.warehouse import build_star_warehouse, read_staged, table_counts
from premiumlake.sources.store import lasting_root, publish


def warehouse_reports_bundle(star: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Run every report over the warehouse tables and publish them together under ``root``."""
    return publish({name: report(star) for name, report in REPORTS.items()}, root, "reports")


def warehouse_reports_bundle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the warehouse, then its reports; returns report_name and row_count."""
    staged, fixed = read_staged(spark, data_dir)
    star = build_star_warehouse(spark, staged, lasting_root(spark, data_dir, "warehouse"), fixed)
    counts = table_counts(warehouse_reports_bundle(star, lasting_root(spark, data_dir, "reports")))
    return counts.select(F.col("table_name").alias("report_name"), "row_count")
