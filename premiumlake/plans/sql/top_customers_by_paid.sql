WITH cust AS (
  SELECT customer_id, arg_min_null(customer_name, arrival_seq) AS customer_name
  FROM staged_payments WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_name, CAST(sum(s.premium_amt_paid_tilldate) AS DECIMAL(28,2)) AS paid_to_date
FROM staged_payments s JOIN cust c USING (customer_id)
GROUP BY c.customer_name
HAVING sum(s.premium_amt_paid_tilldate) IS NOT NULL
ORDER BY paid_to_date DESC, c.customer_name NULLS FIRST
LIMIT 10
