WITH c AS (
  SELECT customer_id, arg_min_null(customer_segment, arrival_seq) AS customer_segment
  FROM staged_payments WHERE customer_id IS NOT NULL GROUP BY customer_id
), p AS (
  SELECT policy_id, arg_min_null(policy_type, arrival_seq) AS policy_type
  FROM staged_payments WHERE policy_id IS NOT NULL GROUP BY policy_id
)
SELECT c.customer_segment, p.policy_type, count(DISTINCT s.customer_id) AS customers,
       count(DISTINCT s.policy_id) AS policies, CAST(sum(s.premium_amt) AS DECIMAL(28,2)) AS total_premium
FROM staged_payments s JOIN c USING (customer_id) JOIN p USING (policy_id)
WHERE p.policy_type IS NOT NULL AND rtrim(p.policy_type, ' ') <> '' AND p.policy_type NOT LIKE '%1900%'
GROUP BY c.customer_segment, p.policy_type
