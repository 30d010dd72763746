SELECT min(arrival_seq) AS arrival_seq, count(*) AS copies
FROM staged_payments
GROUP BY customer_id, customer_name, customer_segment, marital_status, gender, dob,
         effective_start_dt, effective_end_dt, policy_type_id, policy_type, policy_type_desc,
         policy_id, policy_name, premium_amt, policy_term, policy_start_dt, policy_end_dt,
         next_premium_dt, actual_premium_paid_dt, country, region, state_or_province, city,
         postal_code, total_policy_amt, premium_amt_paid_tilldate
