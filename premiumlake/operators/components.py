"""Connected components of an edge table by alternating star contractions.

Each round links every node's larger neighbours, then its smaller ones, to the smallest node
it can see, so chains shorten by a factor per round and the loop ends when nothing changes.
Hot nodes are combined map-side, and each round is checkpointed to the shared folder.  Joins are
sort-merge joins: a broadcast would gather a table that grows with the edges on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premiumlake.session import work_root


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has an edge."""
    work_root(edges.sparkSession)
    own = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    stars = own.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct().checkpoint()
    nodes = stars.select("node").union(stars.select("to")).distinct()
    stars, before = stars.where("node <> to").checkpoint(), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = stars.union(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.where("to > node").join(least.hint("merge"), "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least.hint("merge"), "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        stars = smaller.union(least).distinct().checkpoint()
    return nodes.join(stars.hint("merge"), "node", "left").select("node", F.coalesce("to", "node").alias("component"))
