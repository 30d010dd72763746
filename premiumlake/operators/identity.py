"""Customer identity clusters: ids that share a normalised name and birth date, transitively.

Every id links to the smallest id with the same identity, an aggregation that is combined
map-side, and the links are grouped into connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premiumlake.functions.text import trim_ws
from premiumlake.operators.components import connected_components
from premiumlake.session import work_root


def identity_key(name, dob):
    clean = F.lower(F.regexp_replace(trim_ws(name), r"(?U)\s+", " "))
    return F.concat_ws("\u0001", clean, F.date_format(dob, "yyyy-MM-dd"))


def customer_identity_clusters(staged: DataFrame) -> DataFrame:
    """customer_id, cluster_id (smallest id of its cluster) and cluster_size."""
    work_root(staged.sparkSession)
    known = staged.where(F.col("customer_id").isNotNull())
    named = (known.where(F.col("customer_name").isNotNull() & F.col("dob").isNotNull())
             .select("customer_id", identity_key(F.col("customer_name"), F.col("dob")).alias("identity"))
             .distinct().checkpoint(eager=True))
    first = named.groupBy("identity").agg(F.min("customer_id").alias("first_id"))
    links = named.join(first, "identity").where("customer_id <> first_id")
    groups = connected_components(links, "customer_id", "first_id").withColumnRenamed("node", "customer_id")
    labels = known.select("customer_id").distinct().join(groups, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")
