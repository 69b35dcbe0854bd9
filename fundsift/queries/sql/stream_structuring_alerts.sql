SELECT from_account, from_bank, txn_id AS alert_txn_id, txn_time AS alert_time,
       min(txn_id) OVER arrivals AS first_txn_id, sum(amount_paid) OVER arrivals AS total_sent
FROM payments
WHERE amount_paid BETWEEN 9000 AND 9999
WINDOW arrivals AS (PARTITION BY from_account, from_bank ORDER BY txn_id)
QUALIFY row_number() OVER arrivals = 3
