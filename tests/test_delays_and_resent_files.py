"""The delay curve and resent files against plain Python, and a merge that was stopped."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from premiumlake.plans import deliveries, incremental, instalments
from premiumlake.plans.reports import valid_policy_type
from premiumlake.sources.extracts import parse_extracts
from premiumlake.sources.tables import extract_lines, file_arrivals, staged_payments

TODAY = dt.date(2026, 3, 31)


def plain_curve(staged):
    latest, types = {}, {}
    for r in staged.orderBy("arrival_seq").collect():
        types.setdefault(r.policy_id, r.policy_type)
        if None not in (r.customer_id, r.policy_id, r.next_premium_dt):
            latest[r.customer_id, r.policy_id, r.next_premium_dt] = r.actual_premium_paid_dt
    valid = {r[0] for r in staged.where(valid_policy_type(F.col("policy_type"))).select("policy_type").distinct().collect()}
    delays: dict[str, list[tuple[int, bool]]] = {}
    for (_, policy, due), paid in latest.items():
        if due <= TODAY and types[policy] in valid:
            done = paid is not None and paid <= TODAY
            delays.setdefault(types[policy], []).append((max(((paid if done else TODAY) - due).days, 0), done))
    curve = {}
    for kind, rows in delays.items():
        share = 1.0
        for t in sorted({t for t, done in rows if done}):
            at_risk, paid = sum(own >= t for own, _ in rows), sum(own == t and done for own, done in rows)
            share *= 1 - paid / at_risk
            curve[kind, t] = (at_risk, paid, pytest.approx(share))
    return curve


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_delay_curve(spark, root, name):
    staged = staged_payments(spark, f"{root}/{name}")
    got = {(r.policy_type, r.days_after_due): tuple(r)[2:] for r in instalments.payment_delay_curve(staged).collect()}
    assert got and got == plain_curve(staged)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_resent_files(spark, root, name):
    lines, arrivals = extract_lines(spark, f"{root}/{name}"), file_arrivals(spark, f"{root}/{name}")
    rejected = {r.source_file for r in parse_extracts(lines).rejected.collect()}
    first: dict[str, dt.datetime] = {}
    for r in arrivals.where("arrived_at is not null").collect():
        first[r.source_file] = min(r.arrived_at, first.get(r.source_file, r.arrived_at))
    records: dict[str, set[str]] = {}
    for r in lines.where("source_file is not null").collect():
        own = records.setdefault(r.source_file, set())
        if r.line_no is not None and r.line_no >= 2 and r.line and r.line.replace(",", "").strip():
            own.add(r.line)
    order = sorted(records.keys() - rejected, key=lambda file: (file not in first, first.get(file, dt.datetime.min), file))
    want = []
    for i, file in enumerate(order):
        shared = [len(records[file] & records[before]) for before in order[:i]]
        most = max(shared, default=0)
        seen = records[file] & set().union(*(records[before] for before in order[:i]))
        want.append((file, len(records[file]), len(seen), order[shared.index(most)] if most else None, most))
    assert sorted(map(tuple, deliveries.resent_extract_files(lines, arrivals).collect())) == sorted(want)
    assert any(row[4] for row in want)


def test_a_stopped_merge_goes_on_where_it_was(spark, root, tmp_path, monkeypatch):
    staged, merge, merged = staged_payments(spark, f"{root}/sf0.001"), incremental.merge_batch, []

    def stop_at_second(spark, batch, n, target):
        merged.append(n)
        if merged == [0, 1]:
            raise RuntimeError("stopped")
        merge(spark, batch, n, target)

    monkeypatch.setattr(incremental, "merge_batch", stop_at_second)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.merge_in_batches(staged, str(tmp_path / "merge"), 2)
    counts = dict(map(tuple, incremental.merge_in_batches(staged, str(tmp_path / "merge"), 2).collect()))
    assert merged == [0, 1, 1] and counts["fact_policy_payments"] == staged.count()
