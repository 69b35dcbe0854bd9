WITH RECURSIVE transfers AS (
    FROM payments WHERE from_account <> to_account AND txn_time IS NOT NULL
), carrying(account_number, exposed_at, via_txn_id, direct) AS (
    SELECT to_account, txn_time, txn_id, true FROM transfers WHERE is_laundering = 1
    UNION
    SELECT to_account, txn_time, txn_id, is_laundering IS NOT DISTINCT FROM 1
    FROM (SELECT account_number, min(exposed_at) AS since FROM carrying GROUP BY account_number)
    JOIN transfers ON from_account = account_number AND txn_time > since
)
FROM carrying
QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY exposed_at, via_txn_id) = 1
