SELECT txn_id, from_account, from_bank, txn_time, amount_paid AS current_amount,
       lead(txn_time) OVER history AS next_time, lead(amount_paid) OVER history AS next_amount,
       round(next_amount - amount_paid, 2)::DECIMAL(38, 2) AS change_in_amount
FROM payments
WHERE is_laundering = 1
WINDOW history AS (PARTITION BY from_account ORDER BY txn_time NULLS FIRST, txn_id)
QUALIFY next_amount IS NOT NULL
