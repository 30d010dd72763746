"""The risk model learns a signal that is present and reports a held-out score."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from premiumlake.operators.risk import train_and_score


def test_risk_model_learns_customer_habit(spark):
    # Made-up payments: habitual late payers are late 90% of the time, others 10%.
    random.seed(11)
    rows = []
    seq = 0
    for cust in range(200):
        habit = 0.9 if cust % 3 == 0 else 0.1
        for day in range(10):
            seq += 1
            due = dt.date(2020, 1, 1) + dt.timedelta(days=day * 30)
            late = random.random() < habit
            paid = due + dt.timedelta(days=20 if late else -3)
            rows.append((seq, day, f"c{cust}", f"p{cust % 7}", "Termlife", "Quarterly", "East", "Consumer",
                         5000.0, due, paid))
    df = spark.createDataFrame(rows, "arrival_seq long, detected_day int, customer_id string, policy_id string, "
                                     "policy_type string, policy_term string, region string, customer_segment string, "
                                     "premium_amt double, next_premium_dt date, actual_premium_paid_dt date")
    # A session in which a query was observed cannot be sent to tasks any more.
    observed = Observation()
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    assert observed.get["rows"] == len(rows)
    scores, auc = train_and_score(df, holdout_from_day=7)
    assert scores.count() == len(rows)
    assert auc > 0.75
