WITH q AS (
  SELECT customer_id, region, arrival_seq FROM staged_payments
  WHERE customer_id IS NOT NULL AND region IS NOT NULL AND rtrim(region, ' ') <> ''
), c AS (
  SELECT customer_id, count(DISTINCT region) AS regions,
         arg_min(region, arrival_seq) AS first_region, arg_max(region, arrival_seq) AS last_region
  FROM q GROUP BY customer_id
)
SELECT c.customer_id, c.regions, c.first_region, c.last_region,
       count(*) FILTER (WHERE q.region <> c.first_region) AS payments_elsewhere
FROM c JOIN q USING (customer_id)
WHERE c.regions >= 2
GROUP BY c.customer_id, c.regions, c.first_region, c.last_region
