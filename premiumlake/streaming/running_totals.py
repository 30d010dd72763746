"""Running payment counts and premium totals per batch day and region.

A streaming aggregation keyed by (detected_day, region) keeps its totals in the checkpoint's
state store.  There is no event-time watermark: a record of an early day arriving after later
days simply updates its own day's group.  Each micro-batch's updated groups are merged into a
result table whose rows are replaced by key, so restarts never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def totals_by_day_region(records: DataFrame) -> DataFrame:
    return (
        records.where(F.col("detected_day").isNotNull() & F.col("region").isNotNull())
        .groupBy("detected_day", "region")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("premium_amt").cast("decimal(28,2)").alias("total_premium"))
    )


def write_updates(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")


def run_premium_by_region_day(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                              schema, files_per_trigger: int = 1, available_now: bool = True):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    writer = (
        totals_by_day_region(stream).writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_updates(df, bid, out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest totals of every group: each group's row from the last batch that updated it."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    latest = F.max_by(F.struct("payments", "total_premium"), F.col("batch"))
    return updates.groupBy("detected_day", "region").agg(latest.alias("_t")).select(
        "detected_day", "region", "_t.payments", "_t.total_premium"
    )
