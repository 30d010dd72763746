"""Tables that outlast a run: every build is a release in a folder of its own, one is current.

The table ``published`` under a root folder lists the releases that were completed and checked.
Readers take the one published last, so a build replaces all its tables at once, and one that
fails leaves readers with those they had.  Earlier releases stay until the folder's own retention
removes them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.session import path_exists, work_root

PUBLISHED = "name string, release string, published_at timestamp"


def lasting_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where the outputs of ``job`` over ``data_dir`` lie, the same in every run."""
    source = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/lasting/{job}-{source}"


def new_release(root: str, name: str) -> str:
    """A fresh folder for a release; nobody reads it until it is made current."""
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def make_current(spark: SparkSession, name: str | list[str], folder: str) -> None:
    """From now on readers of ``name``, or of the latest release of any name, use ``folder``.

    Several names are switched together.
    """
    root, _, release = folder.rpartition("/")
    names = F.explode(F.array(*map(F.lit, [name] if isinstance(name, str) else name)))
    rows = spark.range(1).select(names.alias("name"), F.lit(release).alias("release"), F.current_timestamp().alias("published_at"))
    rows.coalesce(1).write.mode("append").parquet(f"{root}/published")


def current_releases(spark: SparkSession, root: str) -> dict[str, str]:
    """For every name published under ``root``, the release published last."""
    if not path_exists(spark, f"{root}/published"):
        return {}
    found = spark.read.schema(PUBLISHED).parquet(f"{root}/published")
    last = found.groupBy("name").agg(F.max(F.struct("published_at", "release")).alias("last"))
    return {row["name"]: row["release"] for row in last.select("name", "last.release").collect()}


def current_release(spark: SparkSession, root: str, name: str | None = None) -> tuple[str, datetime] | None:
    """Folder and time of the release published last, or None."""
    if not path_exists(spark, f"{root}/published"):
        return None
    found = spark.read.schema(PUBLISHED).parquet(f"{root}/published")
    if name is not None:
        found = found.where(F.col("name") == name)
    last = found.agg(F.max(F.struct("published_at", "release")).alias("last")).select("last.*").first()
    return None if last["release"] is None else (f"{root}/{last['release']}", last["published_at"])


def delivered_since(table: DataFrame, moment: datetime) -> bool:
    """Whether a file of the stored ``table`` is newer than ``moment``."""
    return not table.where(F.col("_metadata.file_modification_time") > moment).isEmpty()


def _bucketed_name(folder: str) -> str:
    return f"bucketed_{hashlib.md5(folder.encode()).hexdigest()}"


def write_bucketed(df: DataFrame, folder: str, key: str, buckets: int) -> None:
    """Store ``df`` in one sorted file for each bucket of ``key``."""
    df.repartition(buckets, key).write.option("path", folder).bucketBy(buckets, key).sortBy(key).saveAsTable(_bucketed_name(folder))


def read_bucketed(spark: SparkSession, folder: str, key: str, buckets: int) -> DataFrame:
    """The table that ``write_bucketed`` stored, in any session.

    Tables with equally many buckets of a key are joined by it without a shuffle.
    """
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in spark.read.parquet(folder).schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_bucketed_name(folder)} ({columns}) USING parquet "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{folder}'")
    return spark.table(_bucketed_name(folder))


def publish(tables: dict[str, DataFrame], root: str, name: str,
            check: Callable[[dict[str, DataFrame]], None] | None = None) -> dict[str, DataFrame]:
    """Write ``tables`` as a release, ``check`` what was written, then make it current."""
    spark = next(iter(tables.values())).sparkSession
    folder = new_release(root, name)
    written = {}
    for table, df in tables.items():
        df.write.parquet(f"{folder}/{table}")
        written[table] = spark.read.schema(df.schema).parquet(f"{folder}/{table}")
    if check is not None:
        check(written)
    make_current(spark, name, folder)
    return written


def read_published(spark: SparkSession, root: str, tables: list[str], name: str | None = None) -> dict[str, DataFrame]:
    """``tables`` of the release published last; fails when there is none."""
    found = current_release(spark, root, name)
    if found is None:
        raise FileNotFoundError(f"no release of {name or 'any name'} is published under {root}")
    return {table: spark.read.parquet(f"{found[0]}/{table}") for table in tables}
