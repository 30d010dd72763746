SELECT detected_day, region, count(*) AS records,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer_id,
       count(*) FILTER (WHERE policy_id IS NULL) AS missing_policy_id,
       count(*) FILTER (WHERE customer_id IS NULL AND policy_id IS NULL) AS missing_both
FROM staged_payments GROUP BY detected_day, region
