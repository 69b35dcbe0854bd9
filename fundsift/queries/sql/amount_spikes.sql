WITH paired AS (
    SELECT *, amount_paid AS current_amount,
           lag(amount_paid) OVER (PARTITION BY from_account ORDER BY txn_time NULLS FIRST, txn_id)
               AS previous_amount
    FROM payments
)
SELECT txn_id, from_account, from_bank, previous_amount, current_amount,
       round(current_amount - previous_amount, 2)::DECIMAL(38, 2) AS amount_increase,
       ((current_amount * 1000000)::HUGEINT * 10000 // (previous_amount * 1000000)::HUGEINT + 5)
           // 10 / 10 AS pct_of_previous
FROM paired
WHERE is_laundering = 1 AND previous_amount > 1000 AND current_amount > 5 * previous_amount
