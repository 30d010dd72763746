SELECT arrival_seq,
       md5(concat_ws('||', coalesce(customer_id, ''), coalesce(policy_id, ''), coalesce(policy_type, ''),
                     coalesce(CAST(premium_amt AS VARCHAR), ''), coalesce(region, ''),
                     coalesce(strftime(next_premium_dt, '%Y-%m-%d'), ''),
                     coalesce(strftime(actual_premium_paid_dt, '%Y-%m-%d'), ''))) AS row_hash
FROM staged_payments
