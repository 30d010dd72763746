"""The raw-to-canonical stages on made-up extract files."""

from __future__ import annotations

import datetime as dt
import decimal

from premiumlake.plans import cleaning
from premiumlake.sources.store import read_published
from tests.test_extracts import made_up_lines


def test_canonical_records(spark):
    canon = cleaning.raw_to_canonical(made_up_lines(spark))
    rows = {(r.customer_id, r.arrival_seq): r for r in canon.collect()}
    # 4 readable data lines of the first two files minus one in-file repeat.
    assert len(rows) == 5
    assert sorted(r.arrival_seq for r in rows.values()) == [1, 2, 3, 4, 5]
    by_id = {k[0]: v for k, v in rows.items()}
    assert by_id["1001"].customer_name == "Smith, Anna"
    assert by_id["1001"].premium_amt == decimal.Decimal("60000.00")
    assert by_id["1001"].dob == dt.date(1980, 1, 2)
    assert by_id["1002"].customer_name == 'Say "Hi"' and by_id["1002"].region == "East"
    assert by_id["1003"].region == "East" and by_id["1003"].premium_amt is None
    # blank first Region falls to the second region field; a missing one to the folder's text.
    assert by_id["2001"].region == "West" and by_id["2001"].dob is None
    assert by_id["2002"].region == "Insurance_Details_Us_Mountain West_Day"
    assert by_id["2002"].premium_amt is None
    assert all(r.country == "United States" for r in rows.values())


def test_compose_and_merge(spark):
    rows = [
        ("data/raw/Insurance_details_US_Central_day/x_day2.csv", 1,
         "Customer ID,Customer Title,Customer First Name,Customer Middle Name,Customer Last name,Region,REGION "),
        ("data/raw/Insurance_details_US_Central_day/x_day2.csv", 2, "1,Mr.,ann,,LEE,  ,nan"),
        ("data/raw/Insurance_details_US_Central_day/x_day2.csv", 3, "2,Ms.,, ,,None,central"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    parsed = cleaning.parse_for_cleaning(lines)
    names = {r.line_no: r.customer_name for r in cleaning.compose_names(parsed).collect()}
    assert names == {2: "ann LEE", 3: None}
    merged = {(r.line_no, r.column_name): r.value for r in cleaning.merge_duplicate_columns(parsed).collect()}
    assert merged == {(2, "region"): None, (3, "region"): "central"}
    regions = {r.line_no: r.region for r in cleaning.line_regions(parsed).collect()}
    assert regions == {2: "Central", 3: "Central"}


def test_file_quality_scorecard(spark):
    parsed = cleaning.parse_for_cleaning(made_up_lines(spark))
    got = {r.source_file.split("/")[-1]: tuple(r)[1:] for r in cleaning.file_quality_scorecard(parsed).collect()}
    assert got == {
        # data lines, rejected, missing customer id, missing policy id, bad dates, repeated lines
        "Insurance_details_US_East_day1_2026_03_02.csv": (4, False, 0, 4, 0, 1),
        "Insurance_details_US_Mountain West_DAY-04.csv": (2, False, 0, 2, 1, 0),
        "Insurance_details_US_South_day_07_2026_03_08_late.csv": (2, True, None, None, None, None),
        "no_day_here.csv": (0, False, 0, 0, 0, 0),
    }


def test_summary_counts_what_was_written(spark, tmp_path):
    """Of six readable made-up lines one is a repeat."""
    parsed = cleaning.parse_for_cleaning(made_up_lines(spark), repeats=False)
    row = cleaning.publish_cleaned(parsed, str(tmp_path)).first()
    assert (row.input_rows, row.cleaned_rows, row.duplicates_dropped) == (6, 5, 1)
    assert read_published(spark, str(tmp_path), ["cleaned"])["cleaned"].count() == 5


def test_records_do_not_depend_on_when_repeats_go(spark):
    early, late = (cleaning.clean_extracts(cleaning.parse_for_cleaning(made_up_lines(spark), repeats)) for repeats in (False, True))
    assert early.exceptAll(late).isEmpty() and late.exceptAll(early).isEmpty()
