"""A stored customer history that new batch days extend.

Only a customer's latest version can still change.  Each extension writes the versions that are
open after it, and apart from them those that it closed, which later extensions leave alone.  The
release that is current lists the extensions that make up the history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.operators.history import HISTORY_ATTRIBUTES, customer_history_versions
from premiumlake.sources.store import current_release, lasting_root, publish, read_published
from premiumlake.sources.tables import staged_payments


def _extensions(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """Name and last batch day of each extension, in order; one for each time that days were added."""
    if current_release(spark, root) is None:
        return []
    found = read_published(spark, root, ["extensions"])["extensions"]
    return [(row.extension, row.last_day) for row in found.orderBy("last_day").collect()]


def stored_history(spark: SparkSession, root: str, extensions: list[tuple[str, int]] | None = None) -> DataFrame:
    """All versions: the closed ones of every extension and the open ones of the last."""
    names = [name for name, _ in extensions or _extensions(spark, root)]
    versions = spark.read.parquet(f"{root}/versions")
    own = F.col("extension").isin(names) & F.col("closed") | (F.col("extension") == names[-1])
    return versions.where(own).select("customer_id", "version", "valid_from_day", "valid_to_day", *HISTORY_ATTRIBUTES)


def extend_history(staged: DataFrame, root: str, rebuild: bool = False) -> None:
    """Add the batch days after the last stored one; with ``rebuild``, start again from all days.

    A run that stops midway leaves the history as it was.
    """
    spark = staged.sparkSession
    extensions = [] if rebuild else _extensions(spark, root)
    opened = None
    if extensions:
        staged = staged.where(F.col("detected_day") > extensions[-1][1])
        opened = stored_history(spark, root, extensions).where("valid_to_day is null")
    last_day = staged.agg(F.max("detected_day")).first()[0]
    if last_day is None:
        return
    name = f"day-{last_day}-{uuid.uuid4().hex[:12]}"
    versions = customer_history_versions(staged, opened=opened).withColumn("closed", F.col("valid_to_day").isNotNull())
    versions.write.partitionBy("closed").parquet(f"{root}/versions/extension={name}")
    made_of = spark.createDataFrame([*extensions, (name, last_day)], "extension string, last_day int")
    publish({"extensions": made_of.coalesce(1)}, root, "history")


def customer_history_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored history of ``data_dir`` by its new batch days and return all versions.

    Records of stored days that were delivered since then lead to a new history from all days.
    """
    staged, root = staged_payments(spark, data_dir), lasting_root(spark, data_dir, "customer-history")
    extensions, late = _extensions(spark, root), False
    if extensions:
        stored = current_release(spark, root)[1]
        late = not staged.where((F.col("detected_day") <= extensions[-1][1]) & (F.col("_metadata.file_modification_time") > stored)).isEmpty()
    extend_history(staged, root, rebuild=late)
    return stored_history(spark, root)
