"""Laws of the warehouse, dedup, identity and sampling operators."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from premiumlake.operators.approx import approx_delay_quantiles_by_type, sampled_late_payment_audit
from premiumlake.operators.dedup import drop_cross_day_duplicates, drop_exact_duplicates
from premiumlake.operators.identity import customer_identity_clusters
from premiumlake.operators.keys import number_by_order
from premiumlake.plans.incremental import merge_batch, merged_tables, seq_ranges
from premiumlake.plans.warehouse import Warehouse
from premiumlake.sources.tables import staged_payments


def test_number_by_order_is_dense_and_ordered(spark):
    random.seed(3)
    values = random.sample(range(10**9), 5000)
    df = spark.createDataFrame([(v,) for v in values], "k long").repartition(13)
    got = sorted((r.id, r.k) for r in number_by_order(df, "k", "id", num_partitions=7).collect())
    assert [i for i, _ in got] == list(range(1, 5001))
    assert [k for _, k in got] == sorted(values)


def test_incremental_merge_equals_full_build(spark, root, tmp_path):
    staged = staged_payments(spark, f"{root}/odd")
    target = str(tmp_path / "wh")
    for n, (lo, hi) in enumerate(seq_ranges(staged, 3)):
        merge_batch(spark, staged.where((F.col("arrival_seq") >= lo) & (F.col("arrival_seq") < hi)), n, target)
    # merging a batch again changes nothing
    lo, hi = seq_ranges(staged, 3)[1]
    merge_batch(spark, staged.where((F.col("arrival_seq") >= lo) & (F.col("arrival_seq") < hi)), 1, target)
    merged = merged_tables(spark, target)
    full = Warehouse(staged).tables()
    for name, df in full.items():
        a = sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)
        b = sorted(map(tuple, merged[name].select(*sorted(df.columns)).collect()), key=str)
        assert a == b, name


def test_dedup_laws(spark, root):
    staged = staged_payments(spark, f"{root}/odd")
    exact = drop_exact_duplicates(staged)
    again = drop_exact_duplicates(staged.join(exact, "arrival_seq", "left_semi"))
    assert exact.count() == again.count()
    cross = drop_cross_day_duplicates(staged)
    assert cross.agg(F.sum("copies")).collect()[0][0] == staged.count()
    assert exact.count() >= cross.count()


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_identity = {}
    for cid, ident in rows:
        find(cid)
        if ident is not None:
            by_identity.setdefault(ident, []).append(cid)
    for ids in by_identity.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), set()).add(cid)
    return {cid: (min(g), len(g)) for g in groups.values() for cid in g}


def test_identity_clusters_match_union_find(spark):
    # Made-up customers: ids linked through shared (name, dob) pairs, transitively.
    rows = [
        (1, "c1", "Ann Lee", "1980-01-01"), (2, "c2", " ann  lee ", "1980-01-01"), (3, "c2", "Bo Ray", "1970-05-05"),
        (4, "c3", "BO RAY", "1970-05-05"), (5, "c4", "Cy Doe", None), (6, "c5", "Cy Doe", "1990-01-01"),
        (7, None, "Ann Lee", "1980-01-01"), (8, "c6", "Dee", "1999-09-09"), (9, "c7", "Dee", "1999-09-10"),
    ]
    df = spark.createDataFrame(rows, "arrival_seq long, customer_id string, customer_name string, dob string") \
        .withColumn("dob", F.to_date("dob"))
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customer_identity_clusters(df).collect()}

    def ident(name, dob):
        return None if name is None or dob is None else (" ".join(name.split()).lower(), dob)

    want = union_find_clusters([(c, ident(n, d)) for _, c, n, d in rows if c is not None])
    assert got == want
    assert got["c3"] == ("c1", 3)


def test_delay_quantiles_within_rank_error(spark, root):
    staged = staged_payments(spark, f"{root}/sf0.01")
    got = {r.policy_type: r for r in approx_delay_quantiles_by_type(staged).collect()}
    first_type = staged.where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(
        F.min_by("policy_type", "arrival_seq").alias("t"))
    delays = staged.join(first_type, "policy_id").select(
        "t", F.datediff("actual_premium_paid_dt", "next_premium_dt").alias("d")).where(F.col("d").isNotNull())
    by_type = {}
    for r in delays.collect():
        by_type.setdefault(r.t, []).append(r.d)
    for t, row in got.items():
        values = sorted(by_type[t])
        n = len(values)
        for q, v in ((0.5, row.p50_delay), (0.9, row.p90_delay), (0.99, row.p99_delay)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (t, q)
        assert row.p50_delay <= row.p90_delay <= row.p99_delay


def test_sample_size_bounds_and_repeatability(spark, root):
    staged = staged_payments(spark, f"{root}/sf0.1")
    sample = sampled_late_payment_audit(staged)
    a = sorted(r.arrival_seq for r in sample.collect())
    assert a == sorted(r.arrival_seq for r in sampled_late_payment_audit(staged.repartition(5)).collect())
    assert len(a) == len(set(a))
    pop = staged.where((F.col("actual_premium_paid_dt") > F.col("next_premium_dt"))
                       & F.col("region").isNotNull() & (F.rtrim("region") != ""))
    sizes = {r.region: r["count"] for r in pop.groupBy("region").count().collect()}
    got = {r.region: r["count"] for r in sample.groupBy("region").count().collect()}
    for region, n in sizes.items():
        k = got.get(region, 0)
        assert k >= 1
        assert abs(k - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 2, region


def test_identity_clusters_follow_a_long_chain(spark):
    # Made-up customers: each shares a name with the one before and another with the one after.
    rows = [(f"c{i:03d}", f"Name {i + side}", dt.date(1990, 1, 1)) for i in range(130) for side in (0, 1)]
    df = spark.createDataFrame(rows, "customer_id string, customer_name string, dob date")
    got = customer_identity_clusters(df).collect()
    assert len(got) == 130 and {(r.cluster_id, r.cluster_size) for r in got} == {("c000", 130)}
