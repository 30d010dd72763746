WITH firsts AS (
  SELECT customer_id, arg_min_null(region, arrival_seq) AS region
  FROM staged_payments WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT f.region,
       CAST(sum(s.premium_amt) AS DECIMAL(28,2)) AS total_premium,
       CAST(sum(s.total_policy_amt) AS DECIMAL(28,2)) AS total_policy_amount
FROM staged_payments s JOIN firsts f USING (customer_id)
WHERE f.region IS NOT NULL AND rtrim(f.region, ' ') <> ''
GROUP BY f.region ORDER BY total_premium DESC, f.region
