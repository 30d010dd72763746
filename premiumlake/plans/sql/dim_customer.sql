WITH a AS (
  SELECT 'United States' AS country, coalesce(region, '') AS region,
         coalesce(state_or_province, '') AS state_or_province, coalesce(city, '') AS city,
         coalesce(postal_code, '') AS postal_code, min(arrival_seq) AS first_seq
  FROM staged_payments GROUP BY ALL
), dim_address AS (
  SELECT row_number() OVER (ORDER BY first_seq) AS address_id, * FROM a
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY arrival_seq) AS rn FROM staged_payments
  ) WHERE rn = 1
)
SELECT f.customer_id AS customer_key, f.customer_name, f.customer_segment, f.marital_status, f.gender,
       CAST(strftime(f.dob, '%Y%m%d') AS INTEGER) AS dob_id, d.address_id
FROM firsts f JOIN dim_address d
  ON d.region = coalesce(f.region, '') AND d.state_or_province = coalesce(f.state_or_province, '')
 AND d.city = coalesce(f.city, '') AND d.postal_code = coalesce(f.postal_code, '')
