SELECT policy_id, policy_name, policy_type_id, policy_type, policy_type_desc, policy_term
FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY arrival_seq) AS rn FROM staged_payments
) WHERE rn = 1
