SELECT arrival_seq, 'missing_customer_id' AS issue FROM staged_payments WHERE customer_id IS NULL
UNION ALL
SELECT arrival_seq, 'missing_policy_id' AS issue FROM staged_payments WHERE policy_id IS NULL
