WITH c AS (
  SELECT customer_id, arg_min_null(customer_name, arrival_seq) AS customer_name
  FROM staged_payments WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_name, count(*) AS customer_ids, list_sort(list(customer_id)) AS ids
FROM c WHERE customer_name IS NOT NULL
GROUP BY customer_name HAVING count(*) >= 2
