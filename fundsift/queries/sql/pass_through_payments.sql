WITH transfers AS (
    FROM payments WHERE from_account <> to_account AND txn_time IS NOT NULL
), receipts AS (
    FROM transfers
    QUALIFY row_number() OVER (PARTITION BY to_account, txn_time ORDER BY txn_id DESC) = 1
)
SELECT p.txn_id, p.from_account, p.to_account, p.amount_paid, s.txn_id AS source_txn_id,
       s.from_account AS source_account, s.amount_received AS source_amount
FROM transfers p
ASOF JOIN receipts s ON s.to_account = p.from_account AND p.txn_time > s.txn_time
WHERE p.txn_time <= s.txn_time + INTERVAL 24 HOURS
  AND p.payment_currency = s.receiving_currency
  AND p.amount_paid > 0
  AND p.amount_paid BETWEEN 0.9 * s.amount_received AND s.amount_received
