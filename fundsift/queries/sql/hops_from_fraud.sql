WITH RECURSIVE transfers AS (
    FROM payments WHERE from_account <> to_account
), reached(account_number, hops, nearest_source) USING KEY (account_number) AS (
    SELECT DISTINCT from_account, 0, from_account FROM transfers WHERE is_laundering = 1
    UNION ALL
    SELECT to_account, min(hops) + 1, min(nearest_source)
    FROM reached JOIN transfers ON from_account = account_number
    WHERE to_account NOT IN (SELECT seen.account_number FROM recurring.reached seen)
    GROUP BY to_account
)
FROM reached
