"""Records repeated across batch days, found as each day arrives.

A stored index holds two fingerprints of every distinct record, with its first arrival and its
copies.  A new day is grouped by itself and looked up there; earlier days are not grouped again.
When the index has outgrown the day by far, Spark filters its scan by a Bloom filter of the day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.schema import CANONICAL_COLUMNS
from premiumlake.sources.store import current_release, delivered_since, lasting_root, publish, read_published
from premiumlake.sources.tables import staged_payments

PRINTS = ["print", "check"]
INDEX = "print long, check long, arrival_seq long, copies long, addition string, known boolean"


def fingerprints(columns: list[str]) -> list[Column]:
    """128 bits over ``columns``, in two numbers.  Hashes skip NULLs, so which columns are NULL is hashed too."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(F.lit(i), nulls, *columns).alias(name) for i, name in enumerate(PRINTS)]


def _days(spark: SparkSession, root: str) -> dict[int | None, str]:
    """The indexed batch days and the addition that brought each (a few dozen rows)."""
    if current_release(spark, root) is None:
        return {}
    return {row.detected_day: row.addition for row in read_published(spark, root, ["days"])["days"].collect()}


def _index(spark: SparkSession, root: str, additions: set[str]) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{root}/prints").where(F.col("addition").isin(list(additions)))


def add_days(staged: DataFrame, root: str, rebuild: bool = False) -> None:
    """Index the batch days of ``staged`` that are not yet; with ``rebuild``, all days anew.

    A run that stops midway leaves the index as it was.
    """
    spark = staged.sparkSession
    days = {} if rebuild else _days(spark, root)
    new = {row[0] for row in staged.select("detected_day").distinct().collect()} - days.keys()
    if not new:
        return
    day, labels = F.col("detected_day"), [label for label in new if label is not None]
    fresh = staged.where(day.isin(labels) | day.isNull() if None in new else day.isin(labels))
    rows = fresh.select("arrival_seq", *fingerprints(CANONICAL_COLUMNS)).groupBy(*PRINTS).agg(
        F.min("arrival_seq").alias("arrival_seq"), F.count(F.lit(1)).alias("copies"))
    if days:
        known = _index(spark, root, set(days.values())).where("not known").select(*PRINTS, F.lit(True).alias("known"))
        rows = rows.join(known, PRINTS, "left").withColumn("known", F.coalesce("known", F.lit(False)))
    else:
        rows = rows.withColumn("known", F.lit(False))
    addition = uuid.uuid4().hex[:12]
    rows.write.partitionBy("known").parquet(f"{root}/prints/addition={addition}")
    made_of = [*days.items(), *((label, addition) for label in new)]
    publish({"days": spark.createDataFrame(made_of, "detected_day int, addition string").coalesce(1)}, root, "days")


def distinct_records(spark: SparkSession, root: str) -> DataFrame:
    """arrival_seq of the earliest copy of every distinct record indexed so far, and its copies."""
    rows = _index(spark, root, set(_days(spark, root).values()))
    again = rows.where("known").groupBy(*PRINTS).agg(F.min("arrival_seq").alias("again"), F.sum("copies").alias("more"))
    return rows.where("not known").join(again, PRINTS, "left").select(
        F.least("arrival_seq", "again").alias("arrival_seq"), (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies"))


def drop_cross_day_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the new batch days of ``data_dir`` and return its distinct records.

    Records delivered anew since the last run lead to a new index, unless they are of new days only.
    """
    staged, root = staged_payments(spark, data_dir), lasting_root(spark, data_dir, "record-index")
    indexed, days = current_release(spark, root), _days(spark, root)
    known = F.coalesce(F.col("detected_day").isin([day for day in days if day is not None]), F.lit(None in days))
    add_days(staged, root, rebuild=indexed is not None and delivered_since(staged.where(known), indexed[1]))
    return distinct_records(spark, root)
