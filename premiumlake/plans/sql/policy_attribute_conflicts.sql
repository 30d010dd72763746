WITH long AS (
  SELECT policy_id, arrival_seq, 'policy_name' AS attribute, policy_name AS value FROM staged_payments WHERE policy_id IS NOT NULL
  UNION ALL SELECT policy_id, arrival_seq, 'policy_type_id', policy_type_id FROM staged_payments WHERE policy_id IS NOT NULL
  UNION ALL SELECT policy_id, arrival_seq, 'policy_type', policy_type FROM staged_payments WHERE policy_id IS NOT NULL
  UNION ALL SELECT policy_id, arrival_seq, 'policy_type_desc', policy_type_desc FROM staged_payments WHERE policy_id IS NOT NULL
  UNION ALL SELECT policy_id, arrival_seq, 'policy_term', policy_term FROM staged_payments WHERE policy_id IS NOT NULL
)
SELECT policy_id, attribute,
       count(DISTINCT coalesce(value, chr(0) || 'null')) AS distinct_values,
       arg_min_null(value, arrival_seq) AS first_value
FROM long GROUP BY policy_id, attribute
HAVING count(DISTINCT coalesce(value, chr(0) || 'null')) >= 2
