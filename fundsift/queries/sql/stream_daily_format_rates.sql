SELECT txn_time::DATE AS txn_date, payment_format, count(*) AS total_transactions,
       sum(is_laundering)::BIGINT AS confirmed_fraud, sum(amount_paid) AS total_amount,
       (200000 * confirmed_fraud + sign(confirmed_fraud) * count(*)) // (2 * count(*)) / 1000
           AS fraud_rate_pct
FROM payments
GROUP BY txn_date, payment_format
