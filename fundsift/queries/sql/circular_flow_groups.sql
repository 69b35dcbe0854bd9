WITH RECURSIVE wires AS (
    SELECT from_account, to_account FROM payments
    WHERE is_laundering = 1 AND from_account <> to_account
), reaches(origin, target) AS (
    FROM wires
    UNION
    SELECT origin, to_account FROM reaches JOIN wires ON from_account = target
), members AS (
    SELECT origin AS account_number, min(target) AS group_id, count(*) AS group_accounts
    FROM (FROM reaches INTERSECT SELECT target, origin FROM reaches)
    GROUP BY origin
), inner_wires AS (
    SELECT payer.group_id, count(*) AS group_wires
    FROM wires
    JOIN members payer ON payer.account_number = from_account
    JOIN members payee ON payee.account_number = to_account AND payee.group_id = payer.group_id
    GROUP BY payer.group_id
)
SELECT account_number, group_id, group_accounts, group_wires
FROM members JOIN inner_wires USING (group_id)
