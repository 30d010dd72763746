"""Column functions against straightforward Python versions, on made-up odd values."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from pyspark.sql import functions as F

from premiumlake.functions.dates import parse_date, whole_months_late
from premiumlake.functions.money import parse_amount
from premiumlake.functions.text import (
    MISSING_WORDS, normalize_gender, normalize_header, title_case, trim_and_nullify,
)

# Made-up raw field values covering white space, missing-value words and odd spellings.
RAW = [
    "  Alice ", "\tBob\t", " Carol ", "", "   ", "nan", "NaN", "None", "none", "Null", "NULL",
    "N/A", "n/a", "#N/A N/A", "-1.#QNAN", "a  b", "d'aRCY smith-jones", "TermLife", "3rd", "o'BRIEN-SMITH",
    "Mister. josé", "ÉLODIE", "x", "M", "female", "FEMALE", "f", "Male",
]


def py_trim_nullify(v):
    t = re.sub(r"^\s+|\s+$", "", v)
    return None if t == "" or t in MISSING_WORDS else t


def py_title(v):
    return "".join(p[:1].upper() + p[1:].lower() if p[:1].isalpha() else p
                   for p in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", v))


def py_header(v):
    v = v.lstrip("﻿").strip()
    v = re.sub(r"\s+", "_", v)
    v = re.sub(r"[^\w]", "", v)
    return v.lower()


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_trim_and_nullify(spark):
    rows = one_col(spark, RAW).select("v", trim_and_nullify("v").alias("c")).collect()
    for r in rows:
        assert r.c == py_trim_nullify(r.v), r.v
    again = one_col(spark, RAW).select(trim_and_nullify(trim_and_nullify("v")).alias("a"), trim_and_nullify("v").alias("b"))
    assert all(r.a == r.b for r in again.collect())


def test_title_case(spark):
    values = [v for v in RAW if v.strip()]
    rows = one_col(spark, values).select("v", title_case("v").alias("t")).collect()
    for r in rows:
        assert r.t == py_title(r.v), r.v
    got = dict((r.v, r.t) for r in rows)
    assert got["d'aRCY smith-jones"] == "D'Arcy Smith-Jones"
    assert got["TermLife"] == "Termlife"
    assert got["3rd"] == "3Rd"


def test_normalize_header(spark):
    names = ["State or Province", "Customer Last name", "Customer Last Name", "REGION ", "﻿Customer ID",
             "Premium_Amt_Paid_TillDate", "  policy  type-desc "]
    rows = one_col(spark, names).select("v", normalize_header("v").alias("n")).collect()
    for r in rows:
        assert r.n == py_header(r.v)
    assert py_header("State or Province") == "state_or_province"


def test_parse_date(spark):
    cases = {
        "3/7/1990": dt.date(1990, 3, 7), "03/07/1990": dt.date(1990, 3, 7), "2/30/1990": None,
        "1/1/90": None, "2020-02-29": dt.date(2020, 2, 29), "2019-02-29": None,
        "2020-01-05 13:45:00": dt.date(2020, 1, 5), "05-01-2020": dt.date(2020, 1, 5), "1/0/1900": None,
        "9999-12-31": dt.date(9999, 12, 31), "1/1/2112": dt.date(2112, 1, 1), "soon": None, "1/1/12345": None,
    }
    rows = one_col(spark, list(cases)).select("v", parse_date("v").alias("d")).collect()
    for r in rows:
        assert r.d == cases[r.v], r.v


def test_parse_amount(spark):
    cases = {
        "$60,000.00": decimal.Decimal("60000.00"), "12500.50": decimal.Decimal("12500.50"), "5000": decimal.Decimal("5000.00"),
        "(5)": None, "NaN": None, "5d": None, "1.005": decimal.Decimal("1.01"), "-2.5": decimal.Decimal("-2.50"),
        " 7 ": decimal.Decimal("7.00"), "99999999999999999.99": None, "": None,
    }
    rows = one_col(spark, list(cases)).select("v", parse_amount("v").alias("a")).collect()
    for r in rows:
        assert r.a == cases[r.v], r.v


def test_normalize_gender(spark):
    rows = one_col(spark, ["m", "MALE", "Male", "f", "FEMALE", "x", "X"]).select("v", normalize_gender("v").alias("g")).collect()
    assert {r.v: r.g for r in rows} == {"m": "Male", "MALE": "Male", "Male": "Male", "f": "Female", "FEMALE": "Female",
                                        "x": "x", "X": "X"}


def py_months(due, paid):
    if due is None or paid is None:
        return None
    import calendar
    diff = (paid.year * 12 + paid.month) - (due.year * 12 + due.month)
    both_ends = paid.day == calendar.monthrange(paid.year, paid.month)[1] and due.day == calendar.monthrange(due.year, due.month)[1]
    if paid.day < due.day and not both_ends:
        diff -= 1
    return max(diff, 0)


def test_whole_months_late(spark):
    pairs = [
        (dt.date(2013, 2, 28), dt.date(2013, 8, 20)), (dt.date(2015, 1, 31), dt.date(2015, 7, 30)),
        (dt.date(2015, 1, 31), dt.date(2015, 2, 28)), (dt.date(2015, 1, 30), dt.date(2015, 2, 28)),
        (dt.date(2020, 5, 10), dt.date(2020, 3, 15)), (dt.date(2020, 5, 10), None), (None, dt.date(2020, 1, 1)),
        (dt.date(2012, 3, 30), dt.date(2012, 9, 24)), (dt.date(2016, 2, 29), dt.date(2016, 3, 31)),
    ]
    df = spark.createDataFrame(pairs, "due date, paid date")
    for r in df.select("due", "paid", whole_months_late("due", "paid").alias("m")).collect():
        assert r.m == py_months(r.due, r.paid), (r.due, r.paid)


def test_title_case_of_letters_with_two_capitals(spark):
    """Alone or after another mark, the sharp s becomes two capitals."""
    rows = one_col(spark, ["ßb", "a-ßb", "éA ßB"]).select("v", title_case("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == {"ßb": "SSb", "a-ßb": "A-SSb", "éA ßB": "Éa SSb"}
