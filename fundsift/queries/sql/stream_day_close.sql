WITH days AS (
    SELECT txn_date,
           (SELECT min(txn_id) FROM payments WHERE txn_time >= txn_date + INTERVAL 2 DAYS) AS closed_by
    FROM (SELECT DISTINCT txn_time::DATE AS txn_date FROM payments)
), judged AS (
    SELECT *, txn_time IS NOT NULL AND (closed_by IS NULL OR txn_id < closed_by) AS counts
    FROM payments JOIN days ON txn_time::DATE IS NOT DISTINCT FROM txn_date
), senders AS (
    SELECT txn_date, closed_by, count(*) FILTER (counts) AS wires,
           count(*) FILTER (NOT counts) AS late,
           count(*) FILTER (counts AND is_laundering = 1) AS frauds,
           count(*) FILTER (counts AND amount_paid BETWEEN 9000 AND 9999) AS band_wires,
           sum(amount_paid) FILTER (counts) AS volume
    FROM judged GROUP BY txn_date, closed_by, from_account, from_bank
)
SELECT txn_date, closed_by, sum(wires)::BIGINT AS counted, sum(late)::BIGINT AS set_aside,
       sum(frauds)::BIGINT AS fraud_count, coalesce(sum(volume), 0) AS total_volume,
       count(*) FILTER (band_wires >= 3) AS structuring_alerts,
       count(*) FILTER (wires > 50) AS velocity_alerts
FROM senders GROUP BY txn_date, closed_by
