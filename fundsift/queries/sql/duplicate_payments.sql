SELECT txn_id, min(txn_id) OVER alike AS first_txn_id, count(*) OVER alike AS copies,
       from_account, txn_time, amount_paid
FROM payments
WINDOW alike AS (
    PARTITION BY txn_time, from_bank, from_account, to_bank, to_account, amount_received,
                 receiving_currency, amount_paid, payment_currency, payment_format, is_laundering
)
QUALIFY txn_id > first_txn_id
