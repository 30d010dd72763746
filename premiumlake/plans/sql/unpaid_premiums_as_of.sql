WITH i AS (
  SELECT customer_id, policy_id, next_premium_dt,
         count(actual_premium_paid_dt) AS paid, arg_min_null(premium_amt, arrival_seq) AS premium
  FROM staged_payments
  WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
    AND next_premium_dt <= DATE '2026-03-31'
  GROUP BY ALL
)
SELECT customer_id, count(*) AS unpaid_instalments, CAST(sum(premium) AS DECIMAL(28,2)) AS unpaid_premium,
       min(next_premium_dt) AS oldest_due
FROM i WHERE paid = 0 GROUP BY customer_id
