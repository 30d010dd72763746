"""Late-payment alerts: one alert per instalment, the first time a record shows it paid late.

Records stream in arrival order.  Per instalment a streaming aggregation keeps the first alerting
record (paid more than ``threshold_days`` after the due date) and the time of the micro-batch that
brought it.  Only alerts of the current micro-batch are written, under its id, so a batch that is
run again after a stop replaces its own alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.functions.dates import days_between

ALERT_SCHEMA = ("customer_id string, policy_id string, next_premium_dt date, "
                "first_alert_seq bigint, days_delay int")
KEYS = ["customer_id", "policy_id", "next_premium_dt"]


def alerting_records(records: DataFrame, threshold_days: int = 30) -> DataFrame:
    delay = days_between("next_premium_dt", "actual_premium_paid_dt").cast("int")
    return records.select(*KEYS, "arrival_seq", delay.alias("days_delay")).where(
        F.col("customer_id").isNotNull() & F.col("policy_id").isNotNull()
        & F.col("next_premium_dt").isNotNull() & (F.col("days_delay") > threshold_days)
    )


def new_alerts(records: DataFrame, threshold_days: int = 30) -> DataFrame:
    """The instalments whose first alerting record is in the current micro-batch."""
    # Within a stream, current_timestamp() is the start of the micro-batch, also when it is run again.
    late = alerting_records(records, threshold_days).withColumn("seen", F.current_timestamp())
    return late.groupBy(*KEYS).agg(F.min(F.struct("arrival_seq", "days_delay", "seen")).alias("first")).where(
        F.col("first.seen") == F.current_timestamp()
    ).select(*KEYS, F.col("first.arrival_seq").alias("first_alert_seq"), "first.days_delay")


def run_late_payment_alerts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                            schema, files_per_trigger: int = 1, threshold_days: int = 30,
                            available_now: bool = True):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    writer = (
        new_alerts(stream, threshold_days).writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}"))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def alerts_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(out_dir).drop("batch")
