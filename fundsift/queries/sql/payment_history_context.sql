SELECT txn_id, from_account, amount_paid,
       count(*) OVER past_week AS prior_wires,
       (avg(amount_paid) OVER past_week)::DOUBLE AS prior_avg,
       max(amount_paid) OVER past_week AS prior_max,
       max(txn_time) OVER past_week AS previous_time,
       if(prior_avg > 0, amount_paid / prior_avg, NULL) AS times_usual
FROM payments
WHERE from_account IS NOT NULL AND txn_time IS NOT NULL
WINDOW past_week AS (
    PARTITION BY from_account ORDER BY txn_time
    RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
