"""Country labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premiumlake.functions.text import col_of

# Names of the United States, lower-cased and without dots and spaces.
US_NAMES = ["america", "unitedstates", "unitedstatesofamerica", "us", "usa"]

US_LABEL = "United States"


def normalize_country(c: Column | str, label: str = US_LABEL, force: bool = True) -> Column:
    """The single country label.

    By default every value, foreign or NULL included, becomes ``label``.  With ``force=False``
    only names of the United States do.
    """
    if force:
        return F.lit(label)
    value = col_of(c)
    return F.when(F.lower(F.regexp_replace(value, r"[.\s]", "")).isin(US_NAMES), F.lit(label)).otherwise(value)


def fix_country(staged: DataFrame, label: str = US_LABEL, force: bool = True) -> DataFrame:
    """The staged records with one country label."""
    return staged.withColumn("country", normalize_country("country", label, force))
