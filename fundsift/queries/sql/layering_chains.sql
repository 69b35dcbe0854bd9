WITH RECURSIVE conversions AS (
    FROM payments
    WHERE from_account <> to_account AND payment_currency <> receiving_currency
      AND txn_time IS NOT NULL
), follows AS (
    SELECT a.txn_id AS earlier, b.txn_id AS later
    FROM conversions a
    JOIN conversions b
      ON b.from_account = a.to_account AND b.payment_currency = a.receiving_currency
     AND b.txn_time > a.txn_time AND b.txn_time <= a.txn_time + INTERVAL 24 HOURS
), chains(txn_id, chain_length, first_txn_id) AS (
    SELECT txn_id, 1, txn_id FROM conversions
    UNION ALL
    SELECT later, chain_length + 1, min(first_txn_id)
    FROM chains JOIN follows ON earlier = txn_id
    GROUP BY later, chain_length
)
SELECT txn_id, to_account, receiving_currency, chain_length, first_txn_id
FROM chains JOIN conversions USING (txn_id)
WHERE chain_length >= 3
QUALIFY chain_length = max(chain_length) OVER (PARTITION BY txn_id)
