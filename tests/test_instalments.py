"""Instalment views, deliveries, releases and reloads on small made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from premiumlake.plans import deliveries, instalments
from premiumlake.plans.incremental import load_days, read_master
from premiumlake.plans.releases import compare_releases, publish_release, read_release
from premiumlake.plans.warehouse import Warehouse
from premiumlake.sources.tables import staged_payments

RECORD = ("arrival_seq long, customer_id string, policy_id string, next_premium_dt date, actual_premium_paid_dt date, "
          "policy_end_dt date, policy_term string, premium_amt decimal(18,2), premium_amt_paid_tilldate decimal(18,2)")
D = dt.date


def made_up_records(spark):
    due, end = D(2026, 1, 31), D(2026, 12, 31)
    return spark.createDataFrame([
        (1, "a", "p", due, None, end, "Quarterly", Decimal(10), Decimal(5)),
        (2, "a", "p", due, None, end, "Quarterly", Decimal(10), Decimal(5)),
        (3, "a", "q", due, None, end, "YEARLY", Decimal(7), None),
        (4, "a", "q", due, D(2026, 2, 1), end, "YEARLY", Decimal(7), None),
        (5, "b", "p", None, None, end, "Quarterly", Decimal(3), None),
        (6, None, "p", due, None, end, "Quarterly", Decimal(3), None),
        (7, "c", "p", D(2026, 8, 31), None, end, "half yearly", None, Decimal(1)),
    ], RECORD)


def test_ledger_keeps_the_last_record_and_marks_revisions(spark):
    got = {(r.customer_id, r.policy_id): (r.records, r.premium_amt, r.actual_premium_paid_dt, r.revised)
           for r in instalments.instalment_ledger(made_up_records(spark)).collect()}
    assert got == {("a", "p"): (2, Decimal(10), None, False), ("a", "q"): (2, Decimal(7), D(2026, 2, 1), True),
                   ("c", "p"): (1, None, None, False)}


def test_remaining_premium_by_customer_and_month(spark):
    records = made_up_records(spark)
    value = {r[0]: tuple(r)[1:] for r in instalments.customer_lifetime_value(records).collect()}
    # a, p: due on 30 April, 31 July and 31 October after the cut-off; a, q: paid, next due after its end.
    assert value == {"a": (Decimal(5), 1, Decimal(30)), "b": (None, 0, Decimal(0)), "c": (Decimal(1), 0, Decimal(0))}
    months = sorted(map(tuple, instalments.premium_income_forecast(records).collect()))
    assert months == [(D(2026, 4, 1), 1, Decimal(10)), (D(2026, 7, 1), 1, Decimal(10)),
                      (D(2026, 8, 1), 1, None), (D(2026, 10, 1), 1, Decimal(10))]


def test_late_files_count_from_their_first_arrival(spark):
    path = "Insurance_details_US_East_day{0}/x_2025-01-0{0}.csv"
    rows = [(path.format(1), dt.datetime(2025, 1, 4, 23)), (path.format(1), dt.datetime(2025, 1, 9)),
            (path.format(1), None), (path.format(2), None)]
    got = deliveries.file_arrival_lateness(spark.createDataFrame(rows, "source_file string, arrived_at timestamp"))
    assert sorted(map(tuple, got.collect())) == [("East", "1", 1, 3.0, 3), ("East", "2", 0, None, None)]


def extract(spark, files):
    rows = [(name, n + 1, line) for name, lines in files.items() for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")


def test_coverage_has_every_region_on_every_day(spark):
    lines = extract(spark, {
        "Insurance_details_US_East_day1/a.csv": ["x,y", "1,2", "1,2"], "Insurance_details_US_East_day2/a.csv": ["x", "1,2"],
        "Insurance_details_US_West_day1/a.csv": ["x"], "Insurance_details_US_West/a.csv": ["x", "1"]})
    got = sorted(map(tuple, deliveries.extract_coverage_by_day(lines).collect()))
    assert got == [("East", "1", 1, 0, 2, False), ("East", "2", 1, 1, 0, True),
                   ("West", "1", 1, 0, 0, True), ("West", "2", 0, 0, 0, True)]


def test_a_day_that_became_unreadable_leaves_the_master(spark, tmp_path):
    first, second = "Insurance_details_US_East_day1/a.csv", "Insurance_details_US_East_day2/a.csv"
    master = str(tmp_path / "master")
    load_days(extract(spark, {first: ["x", "1"], second: ["x", "2"]}), ["1", "2"], master)
    assert sorted((r.detected_day, r.value) for r in read_master(spark, master).collect()) == [("1", "1"), ("2", "2")]
    load_days(extract(spark, {first: ["x", "1,1"]}), ["1"], master)
    assert [(r.detected_day, r.value) for r in read_master(spark, master).collect()] == [("2", "2")]


def test_a_release_with_repeated_keys_is_not_published(spark, root, tmp_path):
    staged = staged_payments(spark, f"{root}/sf0.001")
    place = str(tmp_path / "releases")
    early = publish_release(Warehouse(staged.where("detected_day <= 14")).tables(), place, "early")
    late = publish_release(Warehouse(staged).tables(), place, "late")
    broken = {name: table.union(table) if name == "dim_policy" else table for name, table in late.items()}
    with pytest.raises(ValueError, match="dim_policy"):
        publish_release(broken, place, "broken")
    current = read_release(spark, place)
    assert current["dim_policy"].count() == late["dim_policy"].count()
    for row in compare_releases(early, current).collect():
        assert row.removed + row.changed + row.unchanged == early[row.table_name].count()
        assert row.added + row.changed + row.unchanged == late[row.table_name].count()
    facts = compare_releases(early, current).where(F.col("table_name") == "fact_policy_payments").first()
    assert (facts.removed, facts.changed) == (0, 0) and facts.added > 0
