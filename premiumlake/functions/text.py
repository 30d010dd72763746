"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words read as missing values, compared case-sensitively after trimming.
MISSING_WORDS = [
    "nan", "NaN", "-nan", "-NaN", "None", "NA", "N/A", "n/a", "NULL", "null", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Java regular expressions: (?U) makes \s match all Unicode white space (tabs, no-break spaces).
_EDGE_WS = r"(?U)^\s+|\s+$"
_BOM = "﻿"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner white space is kept."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def trim_and_nullify(c: Column | str, missing_words: list[str] | None = None) -> Column:
    """Trimmed text, or NULL when it is empty or one of the missing-value words."""
    t = trim_ws(c)
    words = MISSING_WORDS if missing_words is None else missing_words
    return F.when((t == "") | t.isin(words), F.lit(None).cast("string")).otherwise(t)


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or consists of spaces only."""
    c = col_of(c)
    return c.isNull() | (F.rtrim(c) == "")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each maximal run of letters and lower-case the rest.

    Non-letters are kept, so "d'aRCY smith-jones" becomes "D'Arcy Smith-Jones" and "3rd"
    becomes "3Rd".  Letters are any script (``\\p{L}``).
    """
    value = col_of(c)
    pieces = F.regexp_extract_all(value, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    # ASCII text whose letter runs all start after a space or at the start is what initcap handles;
    # a letter right after another non-letter, or one such as the German sharp s, needs the per-run rule.
    simple = ~value.rlike(r"[^\x00-\x7F]|[^A-Za-z ][A-Za-z]|[A-Za-z][^A-Za-z ]+[A-Za-z]")
    return F.when(value.isNull(), F.lit(None).cast("string")).when(simple, F.initcap(value)).otherwise(
        F.array_join(fixed, "")
    )


def normalize_header(c: Column | str) -> Column:
    """Normalised column name: trim, white-space runs to '_', keep letters, digits and '_', lower-case."""
    t = trim_ws(F.regexp_replace(col_of(c), "^" + _BOM, ""))
    t = F.regexp_replace(t, r"(?U)\s+", "_")
    t = F.regexp_replace(t, r"[^\p{L}\p{Nd}_]", "")
    return F.lower(t)


def normalize_gender(c: Column | str) -> Column:
    """'Male' for m/male and 'Female' for f/female in any case; anything else unchanged."""
    low = F.lower(col_of(c))
    return (
        F.when(low.isin("m", "male"), F.lit("Male"))
        .when(low.isin("f", "female"), F.lit("Female"))
        .otherwise(col_of(c))
    )
