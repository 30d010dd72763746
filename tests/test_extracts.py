"""Raw extract parsing against Python's csv module, on made-up files with odd lines."""

from __future__ import annotations

import csv
import io
from premiumlake.sources.extracts import ingest_long, parse_extracts, path_lineage

FULL = "Customer ID,Customer Name,Region,Premium_Amt,DOB"
ALIAS = "cust_id,customer_full_name,Region,REGION ,premium_amount,date_of_birth"

# Made-up extract files: mixed layouts, a byte-order mark, quoted commas and quotes, a short
# line, a repeated line, an over-long line (rejects its file) and a header-only file.
FILES = {
    "data/raw/Insurance_details_US_East_day/Insurance_details_US_East_day1_2026_03_02.csv": [
        "﻿" + FULL,
        '1001,"Smith, Anna",East,"$60,000.00",1/2/1980',
        '1002,"Say ""Hi""",east,5000,',
        "1003,Bob",
        '1001,"Smith, Anna",East,"$60,000.00",1/2/1980',
    ],
    "data/raw/Insurance_details_US_Mountain West_day/Insurance_details_US_Mountain West_DAY-04.csv": [
        ALIAS,
        "2001,Carl Dee, ,West,12500.50,2/30/1990",
        "2002,Dana Eve,,,(5),1990-01-01",
    ],
    "data/raw/Insurance_details_US_South_day/Insurance_details_US_South_day_07_2026_03_08_late.csv": [
        FULL,
        "3001,Ed Fox,South,5000,1/1/1970",
        "3002,Gil Hay,South,5000,1/1/1970,extra",
    ],
    "data/raw/Insurance_details_US_West_day/no_day_here.csv": [FULL],
}


def made_up_lines(spark):
    rows = [(f, i + 1, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")


def expected_long():
    out = []
    rejected = set()
    for f, lines in FILES.items():
        header = next(csv.reader([lines[0].lstrip("﻿")]))
        data = [(i + 2, next(csv.reader(io.StringIO(line)))) for i, line in enumerate(lines[1:])]
        if any(len(vals) > len(header) for _, vals in data):
            rejected.add(f)
            continue
        for line_no, vals in data:
            for pos, name in enumerate(header):
                v = vals[pos] if pos < len(vals) else ""
                out.append((f, line_no, name, v if v != "" else None))
    return sorted(out, key=str), rejected


def test_ingest_matches_csv_reader(spark):
    parsed = parse_extracts(made_up_lines(spark))
    got = sorted(((r.source_file, r.line_no, r.column_name, r.value) for r in ingest_long(parsed).collect()), key=str)
    want, rejected = expected_long()
    assert got == want
    assert {r.source_file for r in parsed.rejected.collect()} == rejected


def test_path_lineage(spark):
    lineage = {r.source_file: r for r in path_lineage(made_up_lines(spark).select("source_file").distinct()).collect()}
    east = lineage["data/raw/Insurance_details_US_East_day/Insurance_details_US_East_day1_2026_03_02.csv"]
    assert (east.region, east.detected_day, east.batch_date) == ("East", "1", "2026-03-02")
    mw = lineage["data/raw/Insurance_details_US_Mountain West_day/Insurance_details_US_Mountain West_DAY-04.csv"]
    assert (mw.region, mw.detected_day, mw.batch_date) == ("Insurance_details_US_Mountain West_day", "4", None)
    south = lineage["data/raw/Insurance_details_US_South_day/Insurance_details_US_South_day_07_2026_03_08_late.csv"]
    assert (south.region, south.detected_day, south.batch_date) == ("South", "7", "2026-03-08")
    west = lineage["data/raw/Insurance_details_US_West_day/no_day_here.csv"]
    assert west.detected_day == "unknown"


def test_csv_fields_agree_with_the_csv_module(spark, root):
    import csv

    from pyspark.sql import functions as F

    from premiumlake.sources.extracts import csv_values

    # Made-up lines with empty first, middle and last fields beside quoted ones.
    lines = [',"Smith, Anna",x', '"a ""b""",,', ',,"x,y"', '"",1,""', 'plain,,text', ',', '""', '"a,b"']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for line, values in df.select("line", csv_values("line")).collect():
        assert values == next(csv.reader([line]))
    stored = spark.read.parquet(f"{root}/sf0.01/extract_lines.parquet").where(F.col("line").contains('"'))
    rows = stored.select("line", csv_values("line")).collect()
    assert rows and all(values == next(csv.reader([line])) for line, values in rows)
