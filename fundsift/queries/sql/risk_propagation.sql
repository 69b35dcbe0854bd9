WITH RECURSIVE transfers AS (
    FROM payments WHERE from_account <> to_account
), nodes AS (
    SELECT account_number,
           account_number IN (SELECT from_account FROM transfers WHERE is_laundering = 1)
               AS is_source
    FROM (SELECT from_account AS account_number FROM transfers
          UNION SELECT to_account FROM transfers)
), starts AS (
    SELECT *, if(is_source, 1 / count(*) OVER (PARTITION BY is_source), 0) AS restart FROM nodes
), shares AS (
    SELECT from_account, to_account,
           0.85 * count(*) / sum(count(*)) OVER (PARTITION BY from_account) AS share
    FROM transfers GROUP BY from_account, to_account
    UNION ALL
    SELECT account_number, account_number, 0 FROM nodes
), scores(step, account_number, score) AS (
    SELECT 0, account_number, restart FROM starts
    UNION ALL
    SELECT step + 1, account_number, received + restart * (1 - sum(received) OVER ())
    FROM (
        SELECT step, to_account, sum(score * share) AS received
        FROM scores JOIN shares ON from_account = account_number
        WHERE step < 20
        GROUP BY step, to_account
    ) JOIN starts ON account_number = to_account
)
SELECT account_number, is_source, score
FROM scores JOIN nodes USING (account_number)
WHERE step = 20
