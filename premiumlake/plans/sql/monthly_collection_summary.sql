SELECT CAST(date_trunc('month', next_premium_dt) AS DATE) AS due_month, count(*) AS payments,
       count(*) FILTER (WHERE actual_premium_paid_dt <= next_premium_dt) AS paid_on_time,
       count(*) FILTER (WHERE actual_premium_paid_dt > next_premium_dt) AS paid_late,
       count(*) FILTER (WHERE actual_premium_paid_dt IS NULL) AS unpaid,
       CAST(sum(premium_amt) AS DECIMAL(28,2)) AS premium_due
FROM staged_payments WHERE next_premium_dt IS NOT NULL GROUP BY 1
