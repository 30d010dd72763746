"""Customer history across batch days: day-to-day changes and versioned records.

A customer's state on a day is that day's earliest record.  Records are first reduced to one
row per (customer, day) map-side, so even a customer holding a third of all records contributes
at most one row per day to the per-customer window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premiumlake.schema import ADDRESS_PARTS

HISTORY_ATTRIBUTES = [
    "customer_name", "customer_segment", "marital_status", "gender", "dob",
    "region", "state_or_province", "city", "postal_code",
]


def daily_states(staged: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (customer_id, detected_day) with the listed columns of that day's first record."""
    rows = staged.where(F.col("customer_id").isNotNull() & F.col("detected_day").isNotNull())
    first = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col("arrival_seq")).alias("_s")
    return rows.groupBy("customer_id", "detected_day").agg(first).select(
        "customer_id", "detected_day", *[F.col(f"_s.{c}").alias(c) for c in columns]
    )


def customer_attribute_changes(staged: DataFrame) -> DataFrame:
    """Each change of marital status, address or birth date between a customer's consecutive days."""
    address = F.concat_ws("|", *[F.coalesce(F.col(p), F.lit("")) for p in ADDRESS_PARTS])
    states = daily_states(staged, ["marital_status", "dob", *ADDRESS_PARTS]).select(
        "customer_id", "detected_day",
        F.col("marital_status").alias("marital_status"),
        address.alias("address"),
        F.date_format("dob", "yyyy-MM-dd").alias("dob"),
    )
    w = Window.partitionBy("customer_id").orderBy("detected_day")
    attrs = ["marital_status", "address", "dob"]
    paired = states.select(
        "customer_id",
        F.lag("detected_day").over(w).alias("from_day"),
        F.col("detected_day").alias("to_day"),
        *[F.lag(a).over(w).alias(f"_old_{a}") for a in attrs],
        *attrs,
    )
    long = paired.where(F.col("from_day").isNotNull()).select(
        "customer_id", "from_day", "to_day",
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.col(f"_old_{a}").alias("old_value"), F.col(a).alias("new_value"))
            for a in attrs
        ])).alias("_c"),
    )
    return long.where(~F.col("_c.old_value").eqNullSafe(F.col("_c.new_value"))).select(
        "customer_id", "_c.attribute", F.col("from_day").cast("int"), F.col("to_day").cast("int"),
        "_c.old_value", "_c.new_value",
    )


def customer_history_versions(staged: DataFrame, attributes: list[str] | None = None, opened: DataFrame | None = None) -> DataFrame:
    """Versioned customer records: a new version each day the attributes differ from the previous day.

    ``opened`` holds the latest version of customers known from earlier days; theirs go on from it.
    """
    attrs = attributes or HISTORY_ATTRIBUTES
    states = daily_states(staged, attrs).withColumn("version", F.lit(None).cast("int"))
    if opened is not None:
        states = states.unionByName(opened.select("customer_id", F.col("valid_from_day").alias("detected_day"), "version", *attrs))
    w = Window.partitionBy("customer_id").orderBy("detected_day")
    state = F.struct(*[F.col(a) for a in attrs])
    # A known version counts for itself and all before it.
    steps = F.coalesce("version", F.when(F.lag(state).over(w).eqNullSafe(state), 0).otherwise(1))
    opens = states.withColumn("_steps", steps).withColumn("version", F.sum("_steps").over(w).cast("int")).where("_steps > 0")
    wv = Window.partitionBy("customer_id").orderBy("version")
    return opens.select(
        "customer_id", "version",
        F.col("detected_day").cast("int").alias("valid_from_day"),
        (F.lead("detected_day").over(wv) - 1).cast("int").alias("valid_to_day"),
        *attrs,
    )
