"""Master records and withdrawn days against plain rebuilds, and what a release without identities gives away."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from premiumlake.operators.identity import customer_identity_clusters
from premiumlake.plans import persons
from premiumlake.plans.releases import compare_releases, read_release
from premiumlake.plans.warehouse import Warehouse, publish_release
from premiumlake.plans.withdrawals import withdraw_day
from premiumlake.sources.store import lasting_root, read_published
from premiumlake.sources.tables import staged_payments


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_master_records(spark, root, name):
    staged = staged_payments(spark, f"{root}/{name}")
    person = {r.customer_id: r.cluster_id for r in customer_identity_clusters(staged).collect()}
    records = defaultdict(list)
    for r in staged.where("customer_id is not null").orderBy(F.desc("arrival_seq")).collect():
        records[person[r.customer_id]].append(r)
    want = {}
    for master, rows in records.items():
        details = [next((r[c] for r in rows if r[c] is not None and str(r[c]).strip()), None) for c in persons.DETAILS]
        place = next((r for r in rows if all(r[c] is not None and r[c].strip() for c in persons.PLACE)), rows[0])
        want[master] = (sorted({r.customer_id for r in rows}), len(rows), *details, *[place[c] for c in persons.PLACE])
    got = {r.master_id: tuple(r)[1:] for r in persons.customer_master_records_job(spark, f"{root}/{name}").collect()}
    assert got == want
    table = read_published(spark, lasting_root(spark, f"{root}/{name}", "customer-masters"), ["customer_to_master"])
    assert dict(map(tuple, table["customer_to_master"].collect())) == person


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_each_combination_of_traits_covers_enough_people(spark, root, name):
    staged, k = staged_payments(spark, f"{root}/{name}"), 5
    release = persons.deidentified_payments(staged, k).collect()
    people = defaultdict(set)
    for r in release:
        people[r.gender, r.region, r.birth_decade].add(r.person)
    assert people and min(map(len, people.values())) >= k
    traits, payments = {}, Counter()
    for r in staged.where("customer_id is not null").orderBy("arrival_seq").collect():
        gender = {"m": "Male", "male": "Male", "f": "Female", "female": "Female"}.get((r.gender or "").lower(), r.gender)
        traits.setdefault(r.customer_id, (gender, (r.region or "").strip() or None, r.dob and r.dob.year // 10 * 10))
        payments[r.customer_id] += 1
    sizes = Counter(traits.values())
    kept = sorted(payments[c] for c, t in traits.items() if sizes[t] >= k)
    assert sorted(Counter(r.person for r in release).values()) == kept
    assert not {r.person for r in release} & traits.keys()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_a_withdrawn_day_leaves_the_warehouse_of_the_other_records(spark, root, tmp_path, name):
    staged, place = staged_payments(spark, f"{root}/{name}"), str(tmp_path / "warehouse")
    before = publish_release(Warehouse(staged).tables(), place, "all-days")
    sizes = {table: rows.count() for table, rows in before.items()}
    counts = {r.table_name: r for r in withdraw_day(staged, 7, place).collect()}
    assert {table: r.removed + r.changed + r.unchanged for table, r in counts.items()} == sizes
    assert {table for table, r in counts.items() if r.changed} <= {"dim_customer", "dim_policy"}
    assert counts["fact_policy_payments"].removed == staged.where("detected_day = 7").count() > 0
    rebuilt = Warehouse(staged.where("detected_day is null or detected_day <> 7")).tables()
    assert all(r.added == r.removed == r.changed == 0 for r in compare_releases(read_release(spark, place), rebuilt).collect())
    assert all(r.removed == r.changed == 0 for r in withdraw_day(staged, 7, place).collect())
