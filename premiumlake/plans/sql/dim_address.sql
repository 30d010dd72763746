WITH a AS (
  SELECT 'United States' AS country, coalesce(region, '') AS region,
         coalesce(state_or_province, '') AS state_or_province, coalesce(city, '') AS city,
         coalesce(postal_code, '') AS postal_code, min(arrival_seq) AS first_seq
  FROM staged_payments GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_seq) AS address_id,
       country, region, state_or_province, city, postal_code
FROM a
