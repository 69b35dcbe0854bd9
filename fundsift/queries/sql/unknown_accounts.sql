WITH sides AS (
    SELECT from_account AS account_number, from_bank AS bank_id, true AS sends, txn_time
    FROM payments
    UNION ALL
    SELECT to_account, to_bank, false, txn_time FROM payments
), named AS (
    SELECT account_number, bank_id, count(*) FILTER (sends) AS sent,
           count(*) FILTER (NOT sends) AS received, min(txn_time) AS first_seen
    FROM sides
    WHERE account_number IS NOT NULL AND bank_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, EXISTS (FROM accounts a WHERE a.account_number = n.account_number) AS number_known
FROM named n
WHERE NOT EXISTS (
    FROM accounts a WHERE a.account_number = n.account_number AND a.bank_id = n.bank_id
)
