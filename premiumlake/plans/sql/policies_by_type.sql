WITH firsts AS (
  SELECT policy_id, arg_min_null(policy_type, arrival_seq) AS policy_type
  FROM staged_payments GROUP BY policy_id
)
SELECT policy_type, count(*) AS policy_count
FROM firsts
WHERE policy_type IS NOT NULL AND rtrim(policy_type, ' ') <> '' AND policy_type NOT LIKE '%1900%'
GROUP BY policy_type ORDER BY policy_count DESC, policy_type
