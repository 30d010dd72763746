WITH pol AS (
  SELECT policy_id, arg_min_null(policy_type, arrival_seq) AS policy_type
  FROM staged_payments WHERE policy_id IS NOT NULL GROUP BY policy_id
), d AS (
  SELECT policy_id, date_diff('day', next_premium_dt, actual_premium_paid_dt) AS days_delay
  FROM staged_payments WHERE policy_id IS NOT NULL
)
SELECT p.policy_type, avg(d.days_delay)::DOUBLE AS avg_delay_days,
       count(*) FILTER (WHERE d.days_delay <= 0) AS on_time_or_early,
       count(*) AS total_payments
FROM d JOIN pol p USING (policy_id)
WHERE p.policy_type IS NOT NULL AND rtrim(p.policy_type, ' ') <> '' AND p.policy_type NOT LIKE '%1900%'
GROUP BY p.policy_type ORDER BY avg_delay_days NULLS FIRST, p.policy_type
