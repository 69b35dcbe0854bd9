SELECT p.txn_id, p.to_account, p.txn_time, p.amount_received, count(q.txn_id) AS onward_wires,
       sum(q.amount_paid) AS onward_amount, min(q.txn_time) AS first_onward
FROM payments p
LEFT JOIN (FROM payments WHERE to_account IS DISTINCT FROM from_account) q
  ON q.from_account = p.to_account
 AND q.txn_time > p.txn_time AND q.txn_time <= p.txn_time + INTERVAL 24 HOURS
WHERE p.is_laundering = 1 AND p.to_account IS NOT NULL AND p.txn_time IS NOT NULL
GROUP BY ALL
