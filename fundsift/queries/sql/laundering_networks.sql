WITH RECURSIVE wires AS (
    SELECT from_account, to_account FROM payments
    WHERE is_laundering = 1 AND from_account <> to_account
), links(one, other) AS (
    FROM wires UNION SELECT to_account, from_account FROM wires
), connected(account_number, other) AS (
    SELECT one, one FROM links
    UNION
    SELECT account_number, links.other FROM connected JOIN links ON links.one = connected.other
), members AS (
    SELECT account_number, min(other) AS network_id, count(*) AS network_accounts,
           (SELECT count(*) FROM wires WHERE from_account = account_number) AS sent
    FROM connected GROUP BY account_number
)
SELECT account_number, network_id, network_accounts,
       (sum(sent) OVER (PARTITION BY network_id))::BIGINT AS network_wires
FROM members
