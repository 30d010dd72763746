SELECT count(*) AS rows_in, count(*) AS rows_out,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer_id,
       count(*) FILTER (WHERE policy_id IS NULL) AS missing_policy_id
FROM staged_payments
