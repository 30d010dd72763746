"""Raw extract files stored as lines: header parsing, CSV splitting, lineage and rejection.

The extracts arrive as one row per physical line (source_file, line_no, line).  Line 1 of a
file is its header, and files use several header layouts.  A first pass over the lines makes a
small table of files: lineage, header, line count and longest line.  It is combined map-side, so
one huge file is cheap, and stored.  Whatever is about files (rejection, summaries, field
positions) comes from that table; the rows come from one more pass, joined to it.

A file is rejected as a whole when any data line has more fields than its header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premiumlake.functions.text import col_of, normalize_header
from premiumlake.sources.tables import written_once

BOM = "﻿"

# A field: either a double-quoted run (inner quotes doubled) or text up to the next comma.
# Every match starts at the comma before the field, the first one at a comma put before the line.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'

# Folder names of the form Insurance_details_US_<letters>_day carry the region.
REGION_FOLDER_PATTERN = r"(?i)Insurance_details_US_([A-Za-z]+)_day"
# 'day' then an optional space, '_' or '-', then the batch day's digits.
DAY_PATTERN = r"(?i)day[ _-]?(\d+)"
# A batch date: 4, 2 and 2 digits joined by '-' or '_'.
BATCH_DATE_PATTERN = r"(\d{4}[-_]\d{2}[-_]\d{2})"


def unquote(field: Column) -> Column:
    """A field's value: outer quotes removed and doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_values(line: Column | str) -> Column:
    """The unquoted field values of one CSV line (a plain split when the line has no quote)."""
    line = col_of(line)
    return F.when(~line.contains('"'), F.split(line, ",", -1)).otherwise(
        F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), unquote)
    )


def path_lineage(files: DataFrame) -> DataFrame:
    """Add region, detected_day and batch_date derived from ``source_file`` alone."""
    path = F.col("source_file")
    folder = F.regexp_extract(path, r"([^/]+)/[^/]*$", 1)
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    directory = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    region = F.regexp_extract(folder, REGION_FOLDER_PATTERN, 1)
    day_in_name = F.regexp_extract(name, DAY_PATTERN, 1)
    day_in_dir = F.regexp_extract(directory, DAY_PATTERN, 1)
    day_digits = F.when(day_in_name != "", day_in_name).when(day_in_dir != "", day_in_dir)
    day = F.coalesce(F.regexp_replace(day_digits, r"^0+(?=\d)", ""), F.lit("unknown"))
    batch = F.regexp_extract(name, BATCH_DATE_PATTERN, 1)
    return files.withColumns({
        "region": F.when(region != "", region).otherwise(folder),
        "detected_day": day,
        "batch_date": F.when(batch != "", F.translate(batch, "_", "-")),
    })


@dataclass
class ParsedExtracts:
    """The parts of a parsed extract set.

    files:    one row per file: source_file, region, detected_day, batch_date, header (array of
              raw names, BOM dropped; NULL without a header line), norm (normalised names),
              data_lines, longest and longest_at (fields and number of the longest data line),
              rejected, and pos_<name> for each layout name
    readable: source_file, line_no, line and values (array) of the data lines of files that are
              not rejected, with the columns of ``files``
    """

    files: DataFrame
    readable: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """source_file and reason of every rejected file."""
        reason = F.format_string("line %d has %d fields but the header has %d", "longest_at", "longest", F.size("header"))
        return self.files.where("rejected").select("source_file", reason.alias("reason"))


def describe_files(raw: DataFrame, layouts: dict[str, list[str]]) -> DataFrame:
    """The columns of ``ParsedExtracts.files``, from one pass over the lines."""
    is_data = F.col("line_no") >= 2
    # Field count and line number in one long, whose maximum is the longest line that comes first.
    length = F.size(csv_values("line")).cast("long") * (1 << 32) - F.col("line_no")
    # Grouping by the header's text too keeps this a hash aggregation.
    parts = raw.groupBy("source_file", F.when(F.col("line_no") == 1, F.col("line")).alias("header")).agg(
        F.count_if(is_data).alias("data_lines"), F.max(F.when(is_data, length)).alias("length"))
    files = path_lineage(parts.groupBy("source_file").agg(
        F.regexp_replace(F.max("header"), "^" + BOM, "").alias("header"), F.sum("data_lines").alias("data_lines"),
        F.max("length").alias("length")))
    longest = F.shiftright(F.col("length") + ((1 << 32) - 1), 32)
    files = files.withColumn("header", csv_values("header")).withColumns({
        "norm": F.transform("header", normalize_header), "longest": longest,
        "longest_at": longest * (1 << 32) - F.col("length"),
        "rejected": F.coalesce(longest > F.size("header"), F.lit(False))}).drop("length")
    return files.withColumns({f"pos_{name}": field_positions(F.col("norm"), names) for name, names in layouts.items()})


def parse_extracts(extract_lines: DataFrame, layouts: dict[str, list[str]] | None = None, repeats: bool = True,
                   by_day: bool = False) -> ParsedExtracts:
    """Parse every file by its own header and decide which files are rejected.

    Without ``repeats``, of equal lines of a file only the first is parsed; the exchange that finds
    them also spreads the parsing over all tasks, however few row groups the lines are stored in.
    With ``by_day``, lines are gathered by batch day before they are parsed, so that writing them
    by day gives few files for a small day and even ones for a large day.

    ``layouts`` maps an output name to normalised header names; for each, the header's matching
    field positions are computed once per file (column ``pos_<name>``) and carried to its lines.
    """
    raw = extract_lines.select("source_file", "line_no", "line")
    files = written_once(describe_files(raw, layouts or {}), "extract-files")
    data = raw.where(F.col("line_no") >= 2)
    if not repeats:
        data = data.groupBy("source_file", "line").agg(F.min("line_no").alias("line_no"))
    if by_day:
        days = files.select("source_file", "detected_day")
        data = data.join(days, "source_file").hint("rebalance", F.col("detected_day")).select("source_file", "line_no", "line")
    data = data.withColumn("values", csv_values("line"))
    return ParsedExtracts(files, data.join(files.where("not rejected and header is not null"), "source_file"))


def ingest_long(parsed: ParsedExtracts) -> DataFrame:
    """One row per readable file, data line and header position, with file lineage.

    value is the field's unquoted text, NULL when empty or missing from a short line.
    """
    lineage = ["region", "detected_day", "batch_date"]
    exploded = parsed.readable.select(
        "source_file", "line_no", "values", *lineage, F.posexplode("header").alias("_pos", "column_name"))
    value = F.get(F.col("values"), F.col("_pos"))
    return exploded.select("source_file", "line_no", "column_name", F.when(value != "", value).alias("value"), *lineage)


def field_positions(norm: Column, names: list[str]) -> Column:
    """1-based positions of header fields whose normalised name is in ``names``, by name priority
    then header order."""
    idx = F.sequence(F.lit(1), F.greatest(F.size(norm), F.lit(1)))

    def named(name: str):
        def test(j: Column) -> Column:
            return F.get(norm, j - 1) == F.lit(name)
        return test

    parts = [F.filter(idx, named(n)) for n in names]
    return F.flatten(F.array(*parts)) if len(parts) > 1 else parts[0]


def pick_first(values: Column, positions: Column, clean, width: int | None = None) -> Column:
    """The first non-NULL cleaned value among the fields at ``positions``.

    With ``width`` (the most positions any header has for this name) the choice is a plain
    ``coalesce`` over that many slots, which runs in generated code; without it a
    higher-order filter handles any number of positions.
    """
    if width is not None:
        if width == 0:
            return F.lit(None).cast("string")
        slots = [clean(F.get(values, F.get(positions, i) - 1)) for i in range(width)]
        return F.coalesce(*slots) if width > 1 else slots[0]
    cleaned = F.transform(positions, lambda j: clean(F.get(values, j - 1)))
    return F.get(F.filter(cleaned, lambda v: v.isNotNull()), 0)


def position_widths(files: DataFrame, names: list[str]) -> dict[str, int]:
    """The largest number of matching positions per layout name over all headers (one small row)."""
    row = files.agg(*[F.max(F.size(f"pos_{n}")).alias(n) for n in names]).collect()[0]
    return {n: int(row[n] or 0) for n in names}
