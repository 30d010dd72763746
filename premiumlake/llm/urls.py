"""Judge page captures against URL lists as they stood when each page was fetched.

List entries are dated.  Each holds until the next entry for the same pattern, so a pattern's
entries become validity intervals that do not overlap, and a capture meets at most one of
them.  Patterns are a domain, which covers its subdomains, or a host with a first path part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from premiumlake.llm.tables import free_name


def validity_intervals(entries: DataFrame) -> DataFrame:
    """pattern, action, since, until: ``until`` is when the next entry starts, or null.

    Of entries for one pattern on one day, ``block`` wins over ``allow`` and ``remove``.
    Entries with a null in any column are left out.
    """
    named = entries.select(F.lower(F.trim("pattern")).alias("pattern"), F.lower("action").alias("action"), "since").dropna()
    rank = F.when(F.col("action") == "block", 0).when(F.col("action") == "allow", 1).otherwise(2)
    daily = named.groupBy("pattern", "since").agg(F.min(F.struct(rank, "action")).alias("best")).select(
        "pattern", "since", "best.action")
    following = Window.partitionBy("pattern").orderBy("since")
    return daily.withColumn("until", F.lead("since").over(following)).where("action <> 'remove'")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``blocked`` and the ``pattern`` that decided, null where none applies.

    ``captures`` needs ``url`` and ``fetched``; the longest pattern valid then decides.  Equal
    places and days are judged once, so a busy host costs no more than a quiet one.  A null or
    unreadable URL or day meets no entry.  Columns that already have the new names keep them,
    and the new ones get underscores.
    """
    host, part = free_name(captures, "_host"), free_name(captures, "_part")
    located = captures.withColumn(
        host, F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    ).withColumn(part, F.regexp_extract("url", r"^[^:]+://[^/?#]+/([^/?#]*)", 1))
    places = located.select(F.col(host).alias("host"), F.col(part).alias("part"), F.col("fetched").alias("day")).where(
        "host <> '' and day is not null").distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    patterns = F.when(F.col("part") == "", domains).otherwise(F.array_append(domains, F.concat_ws("/", "host", F.lower("part"))))
    tried = places.withColumn("pattern", F.explode(patterns)).join(validity_intervals(entries), "pattern").where(
        (F.col("since") <= F.col("day")) & (F.col("until").isNull() | (F.col("day") < F.col("until"))))
    verdicts = tried.groupBy("host", "part", "day").agg(F.max(F.struct(F.length("pattern"), "pattern", "action")).alias("best"))
    joined = located.join(verdicts, (F.col(host) == verdicts["host"]) & (F.col(part) == verdicts["part"])
                          & (located["fetched"] == verdicts["day"]), "left")
    return joined.select(*[located[c] for c in captures.columns],
                         F.coalesce(F.col("best.action") == "block", F.lit(False)).alias(free_name(captures, "blocked")),
                         F.col("best.pattern").alias(free_name(captures, "pattern")))
