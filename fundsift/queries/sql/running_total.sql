SELECT txn_id, from_account, from_bank, txn_time, amount_paid,
       sum(amount_paid) OVER (PARTITION BY from_account ORDER BY txn_time NULLS FIRST, txn_id)
           AS running_total
FROM payments
WHERE is_laundering = 1
