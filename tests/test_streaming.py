"""Streaming jobs end with the same result as the batch computation, across restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from premiumlake.sources.extracts import ingest_long, parse_extracts
from premiumlake.sources.tables import staged_payments
from premiumlake.streaming import alerts, extract_ingest, running_totals
from tests.test_extracts import made_up_lines


def test_extract_stream_equals_batch_and_restarts(spark, tmp_path):
    lines = made_up_lines(spark)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    # first two files land, the stream runs and stops; the rest land and the stream restarts
    lines.where(F.col("source_file").isin(files[:2])).repartition(2, "source_file").write.mode("append").parquet(landing)
    extract_ingest.run_extract_ingest(spark, landing, out, ckpt).awaitTermination()
    lines.where(~F.col("source_file").isin(files[:2])).coalesce(1).write.mode("append").parquet(landing)
    extract_ingest.run_extract_ingest(spark, landing, out, ckpt).awaitTermination()
    extract_ingest.run_extract_ingest(spark, landing, out, ckpt).awaitTermination()
    got = sorted(map(tuple, extract_ingest.ingested_rows(spark, out).collect()), key=str)
    want = sorted(map(tuple, ingest_long(parse_extracts(lines)).collect()), key=str)
    assert got == want
    assert extract_ingest.rejected_so_far(spark, out).count() == 1


def test_alerts_and_totals_equal_batch(spark, root, tmp_path):
    staged = staged_payments(spark, f"{root}/sf0.001")
    landing = str(tmp_path / "landing")
    bounds = staged.agg(F.min("arrival_seq"), F.max("arrival_seq")).collect()[0]
    step = (bounds[1] - bounds[0]) // 4 + 1
    for i in range(4):
        lo = bounds[0] + i * step
        staged.where((F.col("arrival_seq") >= lo) & (F.col("arrival_seq") < lo + step)).coalesce(1) \
            .write.mode("append").parquet(landing)
    a_out, a_ck = str(tmp_path / "alerts"), str(tmp_path / "alerts_ck")
    alerts.run_late_payment_alerts(spark, landing, a_out, a_ck, staged.schema).awaitTermination()
    alerts.run_late_payment_alerts(spark, landing, a_out, a_ck, staged.schema).awaitTermination()
    got = sorted(map(tuple, alerts.alerts_so_far(spark, a_out).select(
        "customer_id", "policy_id", "next_premium_dt", "first_alert_seq", "days_delay").collect()), key=str)
    delay = F.datediff("actual_premium_paid_dt", "next_premium_dt")
    want = staged.where(F.col("customer_id").isNotNull() & F.col("policy_id").isNotNull()
                        & F.col("next_premium_dt").isNotNull() & (delay > 30)) \
        .groupBy("customer_id", "policy_id", "next_premium_dt") \
        .agg(F.min_by(F.struct(F.col("arrival_seq").alias("s"), delay.alias("d")), "arrival_seq").alias("m")) \
        .select("customer_id", "policy_id", "next_premium_dt", "m.s", "m.d")
    assert got == sorted(map(tuple, want.collect()), key=str)

    t_out, t_ck = str(tmp_path / "totals"), str(tmp_path / "totals_ck")
    running_totals.run_premium_by_region_day(spark, landing, t_out, t_ck, staged.schema).awaitTermination()
    got_t = sorted(map(tuple, running_totals.current_totals(spark, t_out).collect()), key=str)
    want_t = sorted(map(tuple, running_totals.totals_by_day_region(staged).collect()), key=str)
    assert got_t == want_t
