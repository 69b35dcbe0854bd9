SELECT payment_format,
       count(*) FILTER (is_payment) AS payment_count,
       (sum(is_laundering) FILTER (is_payment))::BIGINT AS payment_fraud,
       count(*) FILTER (NOT is_payment) AS message_count,
       (sum(is_laundering) FILTER (NOT is_payment))::BIGINT AS message_fraud
FROM (
    SELECT payment_format, is_laundering, true AS is_payment FROM payments
    UNION ALL
    SELECT payment_format, is_laundering, false FROM stored_wires
)
GROUP BY payment_format
