WITH placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, txn_time) - to_hours(unnest([0, 6, 12, 18]))
                  AS window_start
    FROM payments WHERE txn_time IS NOT NULL
)
SELECT window_start, from_account, from_bank, count(*) AS wire_count,
       sum(amount_paid) AS total_amount
FROM placed
GROUP BY ALL
HAVING count(*) > 50
