WITH paired AS (
    SELECT txn_id, from_account, lag(txn_id) OVER arrivals AS previous_txn_id,
           lag(amount_paid) OVER arrivals AS previous_amount, amount_paid AS current_amount
    FROM payments
    WINDOW arrivals AS (PARTITION BY from_account ORDER BY txn_id)
)
SELECT *,
       ((current_amount * 1000000)::HUGEINT * 10000 // (previous_amount * 1000000)::HUGEINT + 5)
           // 10 / 10 AS pct_of_previous
FROM paired
WHERE previous_amount > 1000 AND current_amount > 5 * previous_amount
