WITH a AS (
  SELECT 'United States' AS country, coalesce(region, '') AS region,
         coalesce(state_or_province, '') AS state_or_province, coalesce(city, '') AS city,
         coalesce(postal_code, '') AS postal_code, min(arrival_seq) AS first_seq
  FROM staged_payments GROUP BY ALL
), dim_address AS (
  SELECT row_number() OVER (ORDER BY first_seq) AS address_id, * FROM a
)
SELECT s.arrival_seq, s.customer_id AS customer_key, s.policy_id,
       CAST(strftime(s.effective_start_dt, '%Y%m%d') AS INTEGER) AS effective_start_date_id,
       CAST(strftime(s.effective_end_dt, '%Y%m%d') AS INTEGER) AS effective_end_date_id,
       CAST(strftime(s.policy_start_dt, '%Y%m%d') AS INTEGER) AS policy_start_date_id,
       CAST(strftime(s.policy_end_dt, '%Y%m%d') AS INTEGER) AS policy_end_date_id,
       CAST(strftime(s.next_premium_dt, '%Y%m%d') AS INTEGER) AS next_premium_date_id,
       CAST(strftime(s.actual_premium_paid_dt, '%Y%m%d') AS INTEGER) AS actual_premium_paid_date_id,
       s.premium_amt, s.total_policy_amt, s.premium_amt_paid_tilldate,
       CAST(date_diff('day', s.next_premium_dt, s.actual_premium_paid_dt) AS INTEGER) AS days_delay,
       CAST(round(s.premium_amt * greatest(coalesce(date_diff('day', s.next_premium_dt, s.actual_premium_paid_dt), 0), 0) / 1200.0, 6) AS DECIMAL(18,6)) AS late_fee_est,
       d.address_id
FROM staged_payments s JOIN dim_address d
  ON d.region = coalesce(s.region, '') AND d.state_or_province = coalesce(s.state_or_province, '')
 AND d.city = coalesce(s.city, '') AND d.postal_code = coalesce(s.postal_code, '')
