WITH firsts AS (
  SELECT customer_id, arg_min_null(region, arrival_seq) AS region
  FROM staged_payments WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT region, count(*) AS customers
FROM firsts WHERE region IS NOT NULL AND rtrim(region, ' ') <> ''
GROUP BY region ORDER BY customers DESC, region
