SELECT payment_format, count(*) AS total_transactions,
       sum(is_laundering)::BIGINT AS confirmed_fraud,
       (20000 * confirmed_fraud + sign(confirmed_fraud) * count(*)) // (2 * count(*)) / 100
           AS fraud_rate_pct
FROM payments
GROUP BY payment_format
