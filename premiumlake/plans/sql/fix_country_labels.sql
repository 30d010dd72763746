SELECT arrival_seq, 'United States' AS country FROM staged_payments
