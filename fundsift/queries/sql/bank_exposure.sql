WITH sides AS (
    SELECT from_bank AS bank, to_bank AS partner, true AS sends, is_laundering FROM payments
    UNION ALL
    SELECT to_bank, from_bank, false, is_laundering FROM payments
)
SELECT bank AS bank_id,
       (SELECT a.bank_name FROM accounts a WHERE a.bank_id = bank AND a.bank_name IS NOT NULL
        GROUP BY a.bank_name ORDER BY count(*) DESC, a.bank_name LIMIT 1) AS bank_name,
       count(*) FILTER (sends) AS sent,
       count(*) FILTER (NOT sends) AS received,
       count(*) FILTER (sends AND is_laundering = 1) AS fraud_sent,
       count(*) FILTER (NOT sends AND is_laundering = 1) AS fraud_received,
       count(DISTINCT partner) FILTER (partner <> bank) AS partner_banks
FROM sides
WHERE bank IS NOT NULL
GROUP BY bank
