"""Ingest extract files continuously as they land.

The landing folder receives Parquet files of extract lines (source_file, line_no, line), each
holding whole extract files.  Every micro-batch is parsed exactly like the batch ingest and
written under its batch id with overwrite, so a replayed batch replaces its own output and
each file is processed once even across restarts.  Rejected files are written as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from premiumlake.plans.ingest import INGEST_COLUMNS
from premiumlake.sources.extracts import ingest_long, parse_extracts

LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    parsed = parse_extracts(batch)
    parsed.rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected/batch={batch_id}")
    ingest_long(parsed).write.mode("overwrite").parquet(f"{out_dir}/rows/batch={batch_id}")


def run_extract_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       files_per_trigger: int = 1, available_now: bool = True):
    """Start the ingest stream; with ``available_now`` it stops once every landed file is done."""
    stream = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every ingested row so far, in the batch ingest's columns."""
    return spark.read.parquet(f"{out_dir}/rows").select(*INGEST_COLUMNS)


def rejected_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rejected").select("source_file", "reason")
