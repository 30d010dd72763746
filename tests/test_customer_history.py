"""Customer history: versions in plain Python, and a stored history against a full rebuild."""

from __future__ import annotations

import os
import shutil

import pytest

from premiumlake.operators.history import HISTORY_ATTRIBUTES, customer_attribute_changes, customer_history_versions
from premiumlake.plans.customer_history import customer_history_versions_job, extend_history, stored_history
from premiumlake.sources.tables import staged_payments


def first_states(staged, columns):
    """{customer: [(day, state of the day's first record)]} in day order."""
    states: dict[str, dict[int, tuple]] = {}
    rows = staged.where("customer_id is not null and detected_day is not null").select(
        "customer_id", "detected_day", *columns).orderBy("arrival_seq").collect()
    for row in rows:
        states.setdefault(row.customer_id, {}).setdefault(row.detected_day, tuple(row)[2:])
    return {customer: sorted(days.items()) for customer, days in states.items()}


def plain_versions(staged):
    out = []
    for customer, days in first_states(staged, HISTORY_ATTRIBUTES).items():
        opens = [days[0]] + [day for before, day in zip(days, days[1:]) if day[1] != before[1]]
        ends = [day - 1 for day, _ in opens[1:]] + [None]
        out += [(customer, i, day, end, *state) for i, ((day, state), end) in enumerate(zip(opens, ends), 1)]
    return sorted(out, key=str)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names if "closed=true" in at}


def test_new_days_leave_closed_versions_alone(spark, root, tmp_path):
    staged, place = staged_payments(spark, f"{root}/sf0.001"), str(tmp_path / "history")
    before: dict[str, int] = {}
    for last_day in (3, 11, 12, 29):
        known = staged.where(f"detected_day <= {last_day}")
        extend_history(known, place)
        assert rows(stored_history(spark, place)) == rows(customer_history_versions(known))
        now = files(place)
        assert before.items() < now.items()
        before = now
    extend_history(staged, place)
    assert files(place) == before


def test_days_delivered_again_are_taken_up(spark, root, tmp_path):
    shutil.copy(f"{root}/sf0.001/staged_payments.parquet", tmp_path)
    table = tmp_path / "staged_payments.parquet"
    os.utime(table, (1_700_000_000, 1_700_000_000))
    first = rows(customer_history_versions_job(spark, str(tmp_path)))
    assert first == rows(customer_history_versions_job(spark, str(tmp_path)))
    changed = tmp_path / "changed"
    staged_payments(spark, str(tmp_path)).where("arrival_seq % 3 > 0").coalesce(1).write.parquet(str(changed))
    os.chmod(table, 0o644)
    shutil.copy(next(changed.glob("*.parquet")), table)
    os.utime(table, (4_000_000_000, 4_000_000_000))
    spark.catalog.clearCache()
    second = rows(customer_history_versions_job(spark, str(tmp_path)))
    assert second == plain_versions(staged_payments(spark, str(tmp_path))) != first
