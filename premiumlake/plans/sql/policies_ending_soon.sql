WITH cust AS (
  SELECT customer_id, arg_min_null(customer_name, arrival_seq) AS customer_name,
         arg_min_null(region, arrival_seq) AS region
  FROM staged_payments WHERE customer_id IS NOT NULL GROUP BY customer_id
), pol AS (
  SELECT policy_id, arg_min_null(policy_name, arrival_seq) AS policy_name
  FROM staged_payments WHERE policy_id IS NOT NULL GROUP BY policy_id
)
SELECT s.policy_id, p.policy_name, s.policy_end_dt AS policy_end_date, c.customer_name, c.region
FROM staged_payments s JOIN cust c USING (customer_id) JOIN pol p USING (policy_id)
WHERE s.policy_end_dt BETWEEN DATE '2035-06-01' AND DATE '2036-06-01'
  AND c.region IS NOT NULL AND rtrim(c.region, ' ') <> ''
ORDER BY policy_end_date, s.policy_id
