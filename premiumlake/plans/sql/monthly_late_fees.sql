WITH m AS (
  SELECT arrival_seq, premium_amt,
    CASE WHEN next_premium_dt IS NULL OR actual_premium_paid_dt IS NULL THEN NULL ELSE
      greatest(0,
        (year(actual_premium_paid_dt) * 12 + month(actual_premium_paid_dt))
        - (year(next_premium_dt) * 12 + month(next_premium_dt))
        - CASE WHEN day(actual_premium_paid_dt) < day(next_premium_dt)
                AND NOT (actual_premium_paid_dt = last_day(actual_premium_paid_dt)
                         AND next_premium_dt = last_day(next_premium_dt)) THEN 1 ELSE 0 END)
    END AS months_late
  FROM staged_payments
)
SELECT arrival_seq, CAST(months_late AS INTEGER) AS months_late,
       CAST(0.005 * months_late AS DECIMAL(9,6)) AS rate,
       CAST(round(premium_amt * CAST(0.005 * months_late AS DECIMAL(9,6)), 2) AS DECIMAL(18,2)) AS late_fee,
       CAST(premium_amt + round(premium_amt * CAST(0.005 * months_late AS DECIMAL(9,6)), 2) AS DECIMAL(18,2)) AS amount_due
FROM m
