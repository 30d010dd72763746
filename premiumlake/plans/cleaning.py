"""Cleaning raw extract values and conforming them to the canonical payment record.

Field values stay in per-line arrays matched to their file's header; a canonical column is
picked from the positions of its aliases, computed once per file.  Nothing is pivoted, and all
clean-up runs as JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from premiumlake.functions.dates import days_between, parse_date
from premiumlake.functions.hashing import ROW_HASH_FIELDS, row_hash
from premiumlake.functions.money import parse_amount
from premiumlake.functions.text import normalize_gender, title_case, trim_and_nullify
from premiumlake.operators.country import fix_country
from premiumlake.operators.keys import number_by_order
from premiumlake.operators.quality import flag_missing_keys
from premiumlake.plans.warehouse import build_star_warehouse, table_counts
from premiumlake.schema import (
    AMOUNT_COLUMNS, CANONICAL_ALIASES, CANONICAL_COLUMNS, DATE_COLUMNS, FIRST_NAME_HEADERS,
    FULL_NAME_HEADERS, LAST_NAME_HEADERS, MIDDLE_NAME_HEADERS, RAW_AMOUNT_HEADERS, RAW_DATE_HEADERS,
    RAW_GENDER_HEADERS, RAW_TITLE_CASE_HEADERS,
)
from premiumlake.sources.extracts import ParsedExtracts, parse_extracts, pick_first, position_widths
from premiumlake.sources.store import lasting_root, publish
from premiumlake.sources.tables import extract_lines, written_once

TITLE_CASED = ["customer_name", "marital_status", "region", "country", "state_or_province", "city",
               "postal_code", "policy_type"]

NAME_LAYOUT = {
    "full_name": FULL_NAME_HEADERS + ["customer"],
    "first_name": FIRST_NAME_HEADERS + ["customerfirstname"],
    "middle_name": MIDDLE_NAME_HEADERS,
    "last_name": LAST_NAME_HEADERS + ["customer_lastname"],
}


def canonical_layout() -> dict[str, list[str]]:
    layout = {c: list(a) for c, a in CANONICAL_ALIASES.items()}
    layout["customer_name"] = NAME_LAYOUT["full_name"]
    layout.update({k: v for k, v in NAME_LAYOUT.items() if k != "full_name"})
    layout["customer_id"] = ["customer_id", "id", "cust_id"]
    return layout


def field_value(values: Column, j: Column) -> Column:
    """A field's text, NULL when it is empty or missing from a short line."""
    v = F.get(values, j - 1)
    return F.when(v != "", v)


def fields_named(parsed: ParsedExtracts, names: list[str]) -> DataFrame:
    """(source_file, line_no, name, value) for readable fields whose normalised header is in ``names``."""
    wanted = F.array(*[F.lit(n) for n in names])
    lines = parsed.readable
    idx = F.sequence(F.lit(1), F.greatest(F.size("norm"), F.lit(1)))
    hits = F.filter(idx, lambda j: F.array_contains(wanted, F.get(F.col("norm"), j - 1)))
    exploded = lines.select("source_file", "line_no", "values", "norm", F.explode(hits).alias("_j"))
    return exploded.select(
        "source_file", "line_no",
        F.get(F.col("norm"), F.col("_j") - 1).alias("name"),
        field_value(F.col("values"), F.col("_j")).alias("value"),
    )


def distinct_clean_values(parsed: ParsedExtracts, names: list[str]) -> DataFrame:
    """Distinct non-NULL trim_and_nullify values of the named fields (column ``value``)."""
    return (
        fields_named(parsed, names)
        .select(trim_and_nullify("value").alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )


def trim_and_nullify_values(parsed: ParsedExtracts) -> DataFrame:
    """Each distinct raw field value with its trimmed-or-NULL form."""
    values = parsed.readable.select(F.explode(F.filter("values", lambda v: v != "")).alias("raw_value")).distinct()
    return values.select("raw_value", trim_and_nullify("raw_value").alias("clean_value"))


def title_case_values(parsed: ParsedExtracts) -> DataFrame:
    return distinct_clean_values(parsed, RAW_TITLE_CASE_HEADERS).select("value", title_case("value").alias("titled"))


def parse_date_values(parsed: ParsedExtracts) -> DataFrame:
    return distinct_clean_values(parsed, RAW_DATE_HEADERS).select(
        F.col("value").alias("raw_value"), parse_date("value").alias("parsed")
    )


def parse_amount_values(parsed: ParsedExtracts) -> DataFrame:
    return distinct_clean_values(parsed, RAW_AMOUNT_HEADERS).select(
        F.col("value").alias("raw_value"), parse_amount("value").alias("amount")
    )


def normalize_gender_values(parsed: ParsedExtracts) -> DataFrame:
    return distinct_clean_values(parsed, RAW_GENDER_HEADERS).select(
        F.col("value").alias("raw_value"), normalize_gender("value").alias("gender")
    )


def usable_region(v: Column) -> Column:
    t = trim_and_nullify(v)
    return F.when(F.lower(t) != "none", t)


def line_regions(parsed: ParsedExtracts) -> DataFrame:
    """Each readable line's region: its own first usable Region field, else the folder's, title-cased."""
    w = position_widths(parsed.files, ["region"])
    return parsed.readable.select(
        "source_file", "line_no",
        title_case(F.coalesce(pick_first(F.col("values"), F.col("pos_region"), usable_region, w["region"]),
                              F.col("region"))).alias("region"),
    )


def merge_duplicate_columns(parsed: ParsedExtracts) -> DataFrame:
    """Per line and repeated normalised header name: the first usable value among those fields."""
    per_name = parsed.files.select("source_file", F.posexplode("norm").alias("_pos", "column_name")).groupBy(
        "source_file", "column_name"
    ).agg(F.array_sort(F.collect_list(F.col("_pos") + 1)).alias("_positions")).where(F.size("_positions") >= 2)
    lines = parsed.readable.select("source_file", "line_no", "values").join(per_name, "source_file")
    value = first_usable_at(F.col("values"), F.col("_positions"))
    return lines.select("source_file", "line_no", "column_name", value.alias("value"))


def first_usable_at(values: Column, positions: Column) -> Column:
    """The first field at ``positions`` whose trimmed text is non-empty and not nan/none (any case)."""
    from premiumlake.functions.text import trim_ws

    def usable(j: Column) -> Column:
        t = trim_ws(F.get(values, j - 1))
        return F.when(t.isNotNull() & (t != "") & ~F.lower(t).isin("nan", "none"), t)

    return F.get(F.filter(F.transform(positions, usable), lambda v: v.isNotNull()), 0)


def composed_name(full: Column, first: Column, middle: Column, last: Column) -> Column:
    """The full name if present, else the non-NULL first, middle and last names joined by spaces."""
    parts = F.concat_ws(" ", first, middle, last)
    return F.coalesce(full, F.when(parts != "", parts))


def compose_names(parsed: ParsedExtracts) -> DataFrame:
    """Customer names of lines whose file splits the name into parts."""
    split_files = F.exists("norm", lambda n: n.isin("customer_first_name", "customer_last_name"))
    v = F.col("values")
    w = position_widths(parsed.files, ["name_full", "name_first", "name_middle", "name_last"])
    return parsed.readable.where(split_files).select(
        "source_file", "line_no",
        composed_name(
            pick_first(v, F.col("pos_name_full"), trim_and_nullify, w["name_full"]),
            pick_first(v, F.col("pos_name_first"), trim_and_nullify, w["name_first"]),
            pick_first(v, F.col("pos_name_middle"), trim_and_nullify, w["name_middle"]),
            pick_first(v, F.col("pos_name_last"), trim_and_nullify, w["name_last"]),
        ).alias("customer_name"),
    )


def name_layout() -> dict[str, list[str]]:
    return {
        "name_full": FULL_NAME_HEADERS,
        "name_first": FIRST_NAME_HEADERS,
        "name_middle": MIDDLE_NAME_HEADERS,
        "name_last": LAST_NAME_HEADERS,
        "region": ["region"],
    }


def file_quality_scorecard(parsed: ParsedExtracts) -> DataFrame:
    """Per file: data lines, rejection, missing keys, unparseable dates and repeated lines."""
    v = F.col("values")
    date_check = F.transform(
        F.col("pos_dates"), lambda j: F.struct(trim_and_nullify(F.get(v, j - 1)).alias("t"))
    )
    bad = F.size(F.filter(date_check, lambda s: s["t"].isNotNull() & parse_date(s["t"]).isNull()))
    w = position_widths(parsed.files, ["score_customer_id", "score_policy_id"])
    per_line = parsed.readable.select(
        "source_file", "line",
        pick_first(v, F.col("pos_score_customer_id"), trim_and_nullify, w["score_customer_id"]).isNull().alias("_no_cust"),
        pick_first(v, F.col("pos_score_policy_id"), trim_and_nullify, w["score_policy_id"]).isNull().alias("_no_pol"),
        bad.alias("_bad"),
    )
    readable = per_line.groupBy("source_file", "line").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("_no_cust").cast("long")).alias("_mc"),
        F.sum(F.col("_no_pol").cast("long")).alias("_mp"), F.sum("_bad").alias("_bd"),
    ).groupBy("source_file").agg(
        F.sum("_mc").alias("missing_customer_id"), F.sum("_mp").alias("missing_policy_id"),
        F.sum("_bd").cast("bigint").alias("bad_dates"), F.sum(F.col("_n") - 1).alias("repeated_lines"),
    )
    return parsed.files.select("source_file", "data_lines", "rejected").join(readable, "source_file", "left").select(
        "source_file", "data_lines", "rejected",
        *[F.when(~F.col("rejected"), F.coalesce(F.col(c), F.lit(0)).cast("bigint")).alias(c)
          for c in ["missing_customer_id", "missing_policy_id", "bad_dates", "repeated_lines"]],
    )


def conform_records(parsed: ParsedExtracts, gender: bool = False) -> DataFrame:
    """Readable lines as canonical text columns (trimmed, NULL for missing), with lineage.

    Each canonical column takes the first non-missing value among its aliases in priority
    order.  Names are composed from parts when a file has no full name.
    """
    v = F.col("values")
    width = position_widths(parsed.files,[*CANONICAL_COLUMNS, "first_name", "middle_name", "last_name", "region"])
    picks = {}
    for c in CANONICAL_COLUMNS:
        picks[c] = pick_first(v, F.col(f"pos_{c}"), trim_and_nullify, width[c])
    picks["customer_name"] = composed_name(
        picks["customer_name"],
        pick_first(v, F.col("pos_first_name"), trim_and_nullify, width["first_name"]),
        pick_first(v, F.col("pos_middle_name"), trim_and_nullify, width["middle_name"]),
        pick_first(v, F.col("pos_last_name"), trim_and_nullify, width["last_name"]),
    )
    picks["region"] = pick_first(v, F.col("pos_region"), usable_region, width["region"])
    if gender:
        picks["gender"] = normalize_gender(picks["gender"])
    return parsed.readable.select(
        "source_file", "line_no", "batch_date",
        F.col("detected_day").try_cast("int").alias("detected_day"),
        *[(F.coalesce(picks[c], F.col("region")) if c == "region" else picks[c]).alias(c)
          for c in CANONICAL_COLUMNS],
    )


def type_records(conformed: DataFrame) -> DataFrame:
    """Title-case names and places, parse dates and amounts."""
    out = []
    for c in conformed.columns:
        if c in DATE_COLUMNS:
            out.append(parse_date(c).alias(c))
        elif c in AMOUNT_COLUMNS:
            out.append(parse_amount(c).alias(c))
        elif c in TITLE_CASED:
            out.append(title_case(c).alias(c))
        else:
            out.append(F.col(c))
    return conformed.select(*out)


def add_derived(typed: DataFrame) -> DataFrame:
    """Age at policy start, payment delay and the record fingerprint."""
    return typed.withColumns({
        "age_at_policy_start": F.floor(days_between("dob", "policy_start_dt") / F.lit(365)).cast("int"),
        "days_delay": days_between("next_premium_dt", "actual_premium_paid_dt").cast("int"),
        "row_hash": row_hash(typed),
    })


def drop_in_file_duplicates(cleaned: DataFrame) -> DataFrame:
    """Keep the first line of rows equal in every cleaned column within one file."""
    keys = [c for c in cleaned.columns if c != "line_no"]
    return cleaned.groupBy(*keys).agg(F.min("line_no").alias("line_no"))


def clean_extracts(parsed: ParsedExtracts, gender: bool = False) -> DataFrame:
    """Conformed, typed, in-file deduplicated and derived records with lineage.

    Derived columns follow from the others, so they are computed for the records that stay.
    """
    cleaned = add_derived(drop_in_file_duplicates(type_records(conform_records(parsed, gender))))
    return cleaned.select(*[c for c in cleaned.columns if c != "line_no"], "line_no")


def assign_arrival_seq(cleaned: DataFrame) -> DataFrame:
    """Number records 1..N in arrival order: batch day (unknown last), batch date, file, line."""
    order = F.struct(
        F.coalesce(F.col("detected_day"), F.lit(1 << 30)).alias("d"),
        F.coalesce(F.col("batch_date"), F.lit("9999-99-99")).alias("b"),
        F.col("source_file").alias("f"),
        F.col("line_no").alias("l"),
    )
    return number_by_order(cleaned.withColumn("_order", order), "_order", "arrival_seq").drop("_order")


def canonical_records(cleaned: DataFrame) -> DataFrame:
    """The staged canonical record: arrival_seq, detected_day and the 26 typed columns.

    The cleaned records are materialised once, so numbering (which samples and then ranks its
    input) does not run the cleaning twice.
    """
    cleaned = written_once(cleaned.select("source_file", "line_no", "batch_date", "detected_day", *CANONICAL_COLUMNS), "cleaned")
    numbered = assign_arrival_seq(cleaned)
    return numbered.select("arrival_seq", "detected_day", *CANONICAL_COLUMNS)


def parse_for_cleaning(lines: DataFrame, repeats: bool = True) -> ParsedExtracts:
    layout = canonical_layout()
    layout.update(name_layout())
    layout["dates"] = RAW_DATE_HEADERS
    # Key fields the file scorecard checks: the key's own header and its one raw alias.
    layout["score_customer_id"] = ["customer_id", "cust_id"]
    layout["score_policy_id"] = ["policy_id", "policyid"]
    return parse_extracts(lines, layout, repeats)


def raw_to_canonical(lines: DataFrame, gender: bool = False, country_label: str = "United States") -> DataFrame:
    """Raw extract lines to country-fixed staged canonical records."""
    cleaned = clean_extracts(parse_for_cleaning(lines, repeats=False), gender)
    return fix_country(canonical_records(cleaned), label=country_label)


def publish_cleaned(parsed: ParsedExtracts, root: str) -> DataFrame:
    """Publish the cleaned records under ``root`` and report on the run in one row.

    The rows written are counted by the write itself; those read are in the table of files.
    """
    written = Observation()
    publish({"cleaned": clean_extracts(parsed).observe(written, F.count(F.lit(1)).alias("rows"))}, root, "cleaned")
    readable = parsed.files.where("not rejected and header is not null")
    return readable.agg(F.coalesce(F.sum("data_lines"), F.lit(0)).alias("input_rows")).select(
        "input_rows", F.lit(written.get["rows"]).cast("long").alias("cleaned_rows"),
        (F.col("input_rows") - written.get["rows"]).alias("duplicates_dropped"),
        F.array(*[F.lit(c) for c in DATE_COLUMNS]).alias("parsed_date_columns"),
        F.array(*[F.lit(c) for c in ROW_HASH_FIELDS]).alias("hash_columns"),
    )


def _parsed(spark: SparkSession, data_dir: str) -> ParsedExtracts:
    return parse_for_cleaning(extract_lines(spark, data_dir))


def trim_and_nullify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trim_and_nullify_values(_parsed(spark, data_dir))


def title_case_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_case_values(_parsed(spark, data_dir))


def parse_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_date_values(_parsed(spark, data_dir))


def parse_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_amount_values(_parsed(spark, data_dir))


def normalize_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_gender_values(_parsed(spark, data_dir))


def normalize_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_regions(_parsed(spark, data_dir))


def merge_duplicate_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_duplicate_columns(_parsed(spark, data_dir))


def compose_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compose_names(_parsed(spark, data_dir))


def file_quality_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_quality_scorecard(_parsed(spark, data_dir))


def conform_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_records(_parsed(spark, data_dir))


def clean_combined_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_extracts(parse_for_cleaning(extract_lines(spark, data_dir), repeats=False))


def cleaning_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_for_cleaning(extract_lines(spark, data_dir), repeats=False)
    return publish_cleaned(parsed, lasting_root(spark, data_dir, "cleaned"))


def standardize_canonical_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical records of the cleaned extracts (country not yet fixed).

    They are written beside a table of issues, one row per record and missing business key.
    """
    canonical = canonical_records(clean_extracts(parse_for_cleaning(extract_lines(spark, data_dir), repeats=False)))
    records = publish({"records": canonical}, lasting_root(spark, data_dir, "standardized"), "records")["records"]
    publish({"issues": standardize_issues(records)}, lasting_root(spark, data_dir, "standardized-issues"), "issues")
    return records


def raw_extracts_to_canonical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_to_canonical(extract_lines(spark, data_dir))


def standardize_issues(canonical: DataFrame) -> DataFrame:
    return flag_missing_keys(canonical, keep=canonical.columns)


def raw_extracts_to_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract lines through to the five warehouse tables; returns each table's row count."""
    canonical = raw_to_canonical(extract_lines(spark, data_dir))
    return table_counts(build_star_warehouse(spark, canonical, lasting_root(spark, data_dir, "raw-warehouse")))
