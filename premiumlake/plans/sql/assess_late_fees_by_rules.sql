WITH p AS (
  SELECT arrival_seq, region, premium_amt,
    CAST(date_diff('day', next_premium_dt, actual_premium_paid_dt) AS INTEGER) AS late_days,
    CAST(CASE WHEN next_premium_dt IS NULL OR actual_premium_paid_dt IS NULL THEN NULL ELSE
      greatest(0,
        (year(actual_premium_paid_dt) * 12 + month(actual_premium_paid_dt))
        - (year(next_premium_dt) * 12 + month(next_premium_dt))
        - CASE WHEN day(actual_premium_paid_dt) < day(next_premium_dt)
                AND NOT (actual_premium_paid_dt = last_day(actual_premium_paid_dt)
                         AND next_premium_dt = last_day(next_premium_dt)) THEN 1 ELSE 0 END)
    END AS INTEGER) AS months_late
  FROM staged_payments
), m AS (
  SELECT p.arrival_seq, r.rule_id, r.flat_fee, r.pct_fee,
         row_number() OVER (PARTITION BY p.arrival_seq ORDER BY r.priority, r.rule_id) AS rn
  FROM p JOIN fee_rules r
    ON p.late_days > 0
   AND (r.region IS NULL OR r.region = p.region)
   AND (r.min_days IS NULL OR p.late_days >= r.min_days) AND (r.max_days IS NULL OR p.late_days <= r.max_days)
   AND (r.min_months IS NULL OR p.months_late >= r.min_months) AND (r.max_months IS NULL OR p.months_late <= r.max_months)
)
SELECT p.arrival_seq, p.late_days, p.months_late, m.rule_id, m.flat_fee, m.pct_fee,
       CAST(CASE WHEN m.rule_id IS NULL THEN 0 ELSE round(m.flat_fee + p.premium_amt * m.pct_fee, 2) END AS DECIMAL(18,2)) AS late_fee_amount
FROM p LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (arrival_seq)
