WITH sides(account_number, bank_id, currency, amount, sends) AS (
    SELECT from_account, from_bank, payment_currency, amount_paid, true FROM payments
    UNION ALL
    SELECT to_account, to_bank, receiving_currency, amount_received, false FROM payments
)
SELECT account_number, bank_id, currency,
       count(*) FILTER (sends) AS wires_out, count(*) FILTER (NOT sends) AS wires_in,
       coalesce(sum(amount) FILTER (sends), 0) AS amount_out,
       coalesce(sum(amount) FILTER (NOT sends), 0) AS amount_in,
       amount_in - amount_out AS net_amount
FROM sides
WHERE account_number IS NOT NULL
GROUP BY account_number, bank_id, currency
