WITH classes AS (
    SELECT is_fraud, count(*) AS account_count, (count(*) + 2) // 5 AS test_accounts,
           account_count - test_accounts AS train_accounts
    FROM (
        SELECT (coalesce(sum(is_laundering), 0) > 0)::INTEGER AS is_fraud
        FROM payments WHERE from_account IS NOT NULL GROUP BY from_account
    )
    GROUP BY is_fraud
)
SELECT is_fraud, account_count, train_accounts, test_accounts,
       sum(train_accounts) OVER () / (count(*) OVER () * train_accounts) AS weight
FROM classes
