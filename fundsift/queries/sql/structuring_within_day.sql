WITH band AS (FROM payments WHERE amount_paid BETWEEN 9000 AND 9999)
SELECT p.txn_id, p.from_account, p.from_bank, p.txn_time, count(*) AS wire_count,
       sum(q.amount_paid) AS total_sent, min(q.txn_time) AS first_wire
FROM band p
JOIN band q
  ON p.from_account IS NOT DISTINCT FROM q.from_account
 AND p.from_bank IS NOT DISTINCT FROM q.from_bank
 AND q.txn_time > p.txn_time - INTERVAL 24 HOURS AND q.txn_time <= p.txn_time
GROUP BY ALL
HAVING count(*) >= 3
