SELECT payment_format, count(*) AS stored, sum(is_laundering)::BIGINT AS fraud_count,
       sum(amount_paid) AS total_paid
FROM stored_wires
GROUP BY payment_format
