SELECT from_account, from_bank, count(*) AS total_wires, sum(amount_paid) AS total_amount,
       min(txn_time) AS first_wire, max(txn_time) AS last_wire
FROM payments
GROUP BY ALL
HAVING count(*) > 50
