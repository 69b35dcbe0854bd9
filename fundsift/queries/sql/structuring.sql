SELECT from_account, from_bank, count(*) AS wire_count, sum(amount_paid) AS total_sent,
       avg(amount_paid)::DOUBLE AS avg_amount,
       min(amount_paid) AS min_amount, max(amount_paid) AS max_amount
FROM payments
WHERE amount_paid BETWEEN 9000 AND 9999
GROUP BY ALL
HAVING count(*) >= 3
