WITH held AS (
    SELECT owner_id, account_number, bank_id, count(*) AS wires, sum(amount_paid) AS amount
    FROM (SELECT DISTINCT owner_id, account_number, bank_id FROM accounts)
    JOIN payments ON from_account = account_number AND from_bank = bank_id
    WHERE owner_id IS NOT NULL AND amount_paid BETWEEN 9000 AND 9999
    GROUP BY ALL
)
SELECT owner_id, sum(wires)::BIGINT AS wire_count, sum(amount) AS total_sent,
       count(*) AS accounts_used, max(wires) < 3 AS missed_by_account_rule
FROM held
GROUP BY owner_id
HAVING wire_count >= 3 AND accounts_used >= 2
