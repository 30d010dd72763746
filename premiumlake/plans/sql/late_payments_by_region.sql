WITH firsts AS (
  SELECT customer_id, arg_min_null(region, arrival_seq) AS region
  FROM staged_payments WHERE customer_id IS NOT NULL GROUP BY customer_id
), late AS (
  SELECT customer_id, premium_amt,
         date_diff('day', next_premium_dt, actual_premium_paid_dt) AS days_delay
  FROM staged_payments
)
SELECT f.region,
       avg(l.days_delay)::DOUBLE AS avg_delay_days,
       CAST(sum(round(l.premium_amt * l.days_delay / 1200.0, 6)) AS DECIMAL(28,6)) AS estimated_late_fees
FROM late l JOIN firsts f USING (customer_id)
WHERE l.days_delay > 0 AND f.region IS NOT NULL AND rtrim(f.region, ' ') <> ''
GROUP BY f.region ORDER BY avg_delay_days DESC, f.region
