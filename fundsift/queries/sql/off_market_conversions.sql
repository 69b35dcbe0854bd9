SELECT txn_id, from_account, from_bank, to_account, payment_currency, receiving_currency, rate,
       median(rate) OVER (PARTITION BY payment_currency, receiving_currency) AS median_rate,
       amount_received - amount_paid * median_rate AS excess
FROM (
    SELECT *, amount_received::DOUBLE / amount_paid::DOUBLE AS rate
    FROM payments
    WHERE payment_currency <> receiving_currency AND amount_paid > 0 AND amount_received > 0
)
QUALIFY abs(rate / median_rate - 1) > 0.1
