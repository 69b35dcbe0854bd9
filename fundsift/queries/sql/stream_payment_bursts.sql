WITH paced AS (
    SELECT *, txn_time > lag(txn_time) OVER (
        PARTITION BY from_account, from_bank ORDER BY txn_time
    ) + INTERVAL 30 MINUTES AS after_pause
    FROM payments WHERE txn_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY from_account, from_bank ORDER BY txn_time
    ) AS burst
    FROM paced
)
SELECT from_account, from_bank, min(txn_time) AS first_wire, max(txn_time) AS last_wire,
       count(*) AS wire_count, sum(amount_paid) AS total_amount
FROM numbered
GROUP BY from_account, from_bank, burst
HAVING count(*) >= 10
