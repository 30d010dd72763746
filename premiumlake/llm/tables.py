"""Intermediate tables in the cluster's shared folder, and column names that cannot clash."""

from __future__ import annotations

from pyspark.sql import DataFrame

from premiumlake.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Like ``checkpoint()`` this cuts the lineage and survives lost executors, but readers can
    prune its columns.  The files stay until the folder's own retention removes them.
    """
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
