SELECT arrival_seq,
       CAST(floor(date_diff('day', dob, policy_start_dt) / 365) AS INTEGER) AS age_at_policy_start
FROM staged_payments
