SELECT txn_id, from_account, from_bank, txn_time, amount_paid,
       max(txn_time) OVER earlier AS silent_since, count(*) OVER earlier AS earlier_wires,
       max(amount_paid) OVER earlier AS earlier_max
FROM payments
WHERE from_account IS NOT NULL AND txn_time IS NOT NULL
WINDOW earlier AS (
    PARTITION BY from_account ORDER BY txn_time
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
)
QUALIFY txn_time >= silent_since + INTERVAL 14 DAYS
    AND amount_paid >= 10000 AND amount_paid > coalesce(earlier_max, 0)
    AND row_number() OVER (
        PARTITION BY from_account, txn_time ORDER BY amount_paid DESC NULLS LAST, txn_id
    ) = 1
