SELECT from_account, from_bank, count(*) AS total_wires, sum(is_laundering)::BIGINT AS fraud_count,
       round(sum(amount_paid), 2)::DECIMAL(38, 2) AS total_amount,
       round(((sum(amount_paid) * 1000000)::HUGEINT // count(amount_paid))::DECIMAL(30, 0)
             * 0.000001, 2)::DECIMAL(38, 2) AS avg_amount,
       round(max(amount_paid)::DECIMAL(38, 6), 2)::DECIMAL(38, 2) AS max_wire,
       rank() OVER (ORDER BY sum(is_laundering) DESC) AS risk_rank
FROM payments
GROUP BY from_account, from_bank
HAVING fraud_count > 0
