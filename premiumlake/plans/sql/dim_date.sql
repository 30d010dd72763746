WITH d AS (
  SELECT DISTINCT full_date FROM (
    SELECT unnest([dob, effective_start_dt, effective_end_dt, policy_start_dt, policy_end_dt,
                   next_premium_dt, actual_premium_paid_dt]) AS full_date
    FROM staged_payments
  ) WHERE full_date IS NOT NULL
)
SELECT full_date, CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, CAST(day(full_date) AS INTEGER) AS day,
       dayname(full_date) AS day_name, CAST(weekofyear(full_date) AS INTEGER) AS weekofyear
FROM d
