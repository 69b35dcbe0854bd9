SELECT grouping(payment_format) = 0 AS by_format, grouping(payment_currency) = 0 AS by_currency,
       grouping(converted) = 0 AS by_converted, payment_format, payment_currency, converted,
       count(*) AS total_transactions, sum(is_laundering)::BIGINT AS confirmed_fraud,
       (200000 * confirmed_fraud + sign(confirmed_fraud) * count(*)) // (2 * count(*)) / 1000
           AS fraud_rate_pct
FROM (SELECT *, payment_currency <> receiving_currency AS converted FROM payments)
GROUP BY CUBE (payment_format, payment_currency, converted)
