SELECT from_account, from_bank, payment_currency, receiving_currency, min(to_bank) AS to_bank,
       count(*) AS mismatch_count, sum(amount_paid) AS total_amount
FROM payments
WHERE payment_currency <> receiving_currency
GROUP BY ALL
HAVING count(*) > 5
