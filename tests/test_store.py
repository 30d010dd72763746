"""Lasting outputs: a second run replaces them, a failed one leaves them, and later stages find them."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from premiumlake.plans import bundle, reports, star_reports, staged, warehouse
from premiumlake.plans.releases import read_release
from premiumlake.sources.store import current_release, lasting_root, read_published
from premiumlake.sources.tables import staged_payments
from tests.helpers import norm_rows


@pytest.fixture
def tables(root, tmp_path):
    """A data folder of its own, whose records a test may deliver anew."""
    folder = tmp_path / "tables"
    folder.mkdir()
    shutil.copy(f"{root}/sf0.001/staged_payments.parquet", folder)
    os.chmod(folder / "staged_payments.parquet", 0o644)
    os.utime(folder / "staged_payments.parquet", (1_700_000_000, 1_700_000_000))
    return str(folder)


def test_a_second_build_replaces_the_warehouse_and_a_failed_one_leaves_it(spark, tables):
    place = lasting_root(spark, tables, "warehouse")
    counts = [sorted(map(tuple, warehouse.build_star_warehouse_job(spark, tables).collect())) for _ in range(2)]
    assert counts[0] == counts[1]
    current = read_release(spark, place)
    assert {(name, table.count()) for name, table in current.items()} == set(counts[0])
    folder = current_release(spark, place)[0]
    broken = {name: table.union(table) for name, table in current.items()}
    with pytest.raises(ValueError, match="repeats"):
        warehouse.publish_release(broken, place, "warehouse")
    assert current_release(spark, place)[0] == folder


def test_records_with_fixed_country_are_preferred_until_new_ones_arrive(spark, tables):
    assert warehouse.read_staged(spark, tables)[1] is False
    labels = staged.fix_country_labels_job(spark, tables)
    records, fixed = warehouse.read_staged(spark, tables)
    assert fixed and records.count() == labels.count() == staged_payments(spark, tables).count()
    assert [r[0] for r in records.select("country").distinct().collect()] == ["United States"]
    os.utime(f"{tables}/staged_payments.parquet", (4_000_000_000, 4_000_000_000))
    assert warehouse.read_staged(spark, tables)[1] is False


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_reports_from_the_warehouse_equal_those_from_the_records(spark, root, name):
    records = staged_payments(spark, f"{root}/{name}")
    star = warehouse.Warehouse(records).tables()
    for report, run in star_reports.REPORTS.items():
        one, two = run(star), reports.REPORTS[report](records)
        assert one.dtypes == two.dtypes, report
        assert norm_rows(map(tuple, one.collect())) == norm_rows(map(tuple, two.collect())), report


def test_reports_are_replaced_together(spark, tables):
    counts = [dict(map(tuple, bundle.warehouse_reports_bundle_job(spark, tables).collect())) for _ in range(2)]
    assert counts[0] == counts[1] and set(counts[0]) == set(reports.REPORTS)
    found = read_published(spark, lasting_root(spark, tables, "reports"), list(reports.REPORTS))
    assert {name: table.count() for name, table in found.items()} == counts[0]


def test_an_export_replaces_the_one_before(spark, tables):
    for form, first in (("yyyy-MM-dd", r"^\d{4}-"), ("dd-MM-yyyy", r"^\d\d-")):
        rows = staged.export_canonical_by_day(staged_payments(spark, tables), f"{tables}/export", form)
        folder = current_release(spark, f"{tables}/export")[0]
        written = spark.read.option("header", True).csv(folder)
        assert written.count() == rows.count()
        assert written.where(F.col("dob_text").isNotNull() & ~F.col("dob_text").rlike(first)).isEmpty()
        days = {path.split("=")[-1] for path in os.listdir(folder) if "=" in path}
        assert days == {str(r[0]) if r[0] is not None else "unknown" for r in rows.select("detected_day").distinct().collect()}
        assert all(len([f for f in os.listdir(f"{folder}/detected_day={day}") if f.endswith(".csv")]) == 1 for day in days)
