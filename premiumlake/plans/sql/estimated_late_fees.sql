SELECT arrival_seq,
       CAST(date_diff('day', next_premium_dt, actual_premium_paid_dt) AS INTEGER) AS days_delay,
       CAST(round(premium_amt * greatest(coalesce(date_diff('day', next_premium_dt, actual_premium_paid_dt), 0), 0) / 1200.0, 6) AS DECIMAL(18,6)) AS late_fee_est
FROM staged_payments
