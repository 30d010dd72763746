"""Stored state that new days and new rules extend: nothing else is read, grouped or written again."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from premiumlake.operators.dedup import drop_cross_day_duplicates
from premiumlake.operators.fees import RULE_FEE_COLUMNS, assess_late_fees_by_rules
from premiumlake.plans.fee_versions import facts_with_fees, publish_facts, publish_fees
from premiumlake.plans.incremental import lines_by_day, load_day_incremental_job, load_days, read_master
from premiumlake.plans.repeats import add_days, distinct_records, fingerprints
from premiumlake.plans.warehouse import Warehouse
from premiumlake.sources.tables import fee_rules, staged_payments
from tests.helpers import norm_rows, spark_rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def rows(df):
    return norm_rows(spark_rows(df))


def files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder)
            for name in names if name.endswith(".parquet")}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_a_new_fee_version_writes_fees_only_and_joins_without_a_shuffle(spark, root, tmp_path, name):
    staged, rules, place = staged_payments(spark, f"{root}/{name}"), fee_rules(spark, f"{root}/{name}"), str(tmp_path)
    publish_facts(staged, place, buckets=3)
    publish_fees(staged, rules, place)
    before, first = files(place), rows(facts_with_fees(spark, place).select("arrival_seq", *RULE_FEE_COLUMNS))
    assert first == rows(assess_late_fees_by_rules(staged, rules))
    dearer = rules.withColumn("flat_fee", (F.col("flat_fee") + 1).cast("decimal(18,2)"))
    publish_fees(staged, dearer, place)
    both = facts_with_fees(spark, place)
    assert "Exchange" not in plan(both)
    assert rows(both.select("arrival_seq", *RULE_FEE_COLUMNS)) == rows(assess_late_fees_by_rules(staged, dearer)) != first
    facts = Warehouse(staged).fact()
    assert rows(both.drop("address_id", *RULE_FEE_COLUMNS)) == rows(facts.drop("address_id"))
    now = files(place)
    assert before.items() < now.items()
    written = spark.read.parquet(*[path for path in now.keys() - before.keys() if "/fees/" in path])
    assert set(written.columns) == {"arrival_seq", *RULE_FEE_COLUMNS}
    assert not any("/payments/" in path for path in now.keys() - before.keys())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_days_added_to_the_record_index_equal_one_grouping(spark, root, tmp_path, name):
    staged, place = staged_payments(spark, f"{root}/{name}"), str(tmp_path)
    # Later days first, so that an earlier arrival turns up after its copies; days missing or unknown come last.
    for days in ("detected_day > 20", "detected_day > 3", "true"):
        before = files(f"{place}/prints")
        add_days(staged.where(days), place)
        assert before.items() <= files(f"{place}/prints").items()
        assert rows(distinct_records(spark, place)) == rows(drop_cross_day_duplicates(staged.where(days)))
    before = files(place)
    add_days(staged, place)
    assert files(place) == before
    add_days(staged, place, rebuild=True)
    assert rows(distinct_records(spark, place)) == rows(drop_cross_day_duplicates(staged))


def test_fingerprints_tell_where_a_null_stands(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "a"), ("aa", ""), (None, None)], "x string, y string")
    assert df.select(*fingerprints(["x", "y"])).distinct().count() == 5


def test_loading_a_day_reads_that_day_only(spark, root, tmp_path):
    lines = lines_by_day(spark, f"{root}/sf0.001")
    day = plan(lines.where(F.col("detected_day").isin(["7"])))
    assert re.search(r"PartitionFilters: \[[^]]*detected_day#\d+ = 7", day)
    master = str(tmp_path / "master")
    load_days(lines, ["7", "8"], master)
    seven = rows(read_master(spark, master).where("detected_day = '7'"))
    load_days(lines, ["8"], master)
    assert seven and rows(read_master(spark, master).where("detected_day = '7'")) == seven
