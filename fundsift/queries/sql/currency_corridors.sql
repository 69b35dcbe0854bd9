SELECT payment_currency, receiving_currency, count(*) AS conversions,
       count(*) FILTER (is_laundering = 1) AS fraud_count, count(DISTINCT from_account) AS senders,
       sum(amount_paid) AS total_paid, sum(amount_received) AS total_received,
       median(if(amount_paid > 0 AND amount_received > 0,
                 amount_received::DOUBLE / amount_paid::DOUBLE, NULL)) AS median_rate
FROM payments
WHERE payment_currency <> receiving_currency
GROUP BY ALL
