WITH sides(account_number, partner, txn_time, sends) AS (
    SELECT from_account, to_account, txn_time, true FROM payments
    UNION ALL
    SELECT to_account, from_account, txn_time, false FROM payments
)
SELECT account_number, txn_time::DATE AS txn_date,
       count(DISTINCT partner) FILTER (NOT sends) AS payers,
       count(DISTINCT partner) FILTER (sends) AS payees,
       count(*) FILTER (NOT sends) AS wires_in, count(*) FILTER (sends) AS wires_out,
       CASE WHEN payers < 10 THEN 'fan_out' WHEN payees < 10 THEN 'fan_in' ELSE 'both' END
           AS pattern
FROM sides
WHERE account_number <> partner AND txn_time IS NOT NULL
GROUP BY account_number, txn_date
HAVING payers >= 10 OR payees >= 10
