"""Rows written by day go straight to their day's file, without a sort of all of them."""

from __future__ import annotations
from pyspark.sql import functions as F
from premiumlake.sources.tables import OPEN_DAYS, write_by_day
from tests.helpers import norm_rows, spark_rows

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def test_more_days_than_open_files_are_written_whole(spark, tmp_path):
    rows = spark.range(0, 5000, 1, 2).select("id", (F.col("id") % (3 * OPEN_DAYS)).cast("int").alias("detected_day"))
    write_by_day(rows, f"{tmp_path}/rows")
    assert norm_rows(spark_rows(spark.read.parquet(f"{tmp_path}/rows"))) == norm_rows(spark_rows(rows))
