"""Dense surrogate keys numbered by first appearance, without a single-partition sort.

A global ``row_number()`` sends every row to one task.  Instead the rows are range-partitioned
on the order column, sorted and numbered inside each partition, and shifted by the row counts of
the partitions before them.  The offsets table has one row per partition, so broadcasting it is
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premiumlake.sources.tables import written_once

# monotonically_increasing_id() holds the row's place in the lower 33 bits, its partition above.
PLACE_BITS = 33


def number_by_order(df: DataFrame, order_col: str, id_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..N following ascending ``order_col`` (values must be unique and non-NULL)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(order_col)).sortWithinPartitions(order_col)
    # Materialise once so the counts and the numbering see the same partitioning.
    placed = written_once(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_part", F.shiftright("_at", PLACE_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, F.col("_offset") + place + 1)
        .drop("_at", "_part", "_offset")
    )
