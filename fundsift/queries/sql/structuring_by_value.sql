WITH RECURSIVE rates AS (
    SELECT payment_currency, receiving_currency, count(*) AS conversions,
           median(amount_received::DOUBLE / amount_paid::DOUBLE) AS rate
    FROM payments
    WHERE payment_currency <> receiving_currency AND amount_paid > 0 AND amount_received > 0
    GROUP BY ALL
), quotes (sold, via, conversions, rate, inverse) AS (
    SELECT payment_currency, receiving_currency, conversions, rate, false FROM rates
    UNION ALL
    SELECT receiving_currency, payment_currency, conversions, 1 / rate, true FROM rates
), units (payment_currency, unit_value, steps, seen) AS (
    SELECT 'US Dollar', 1::DOUBLE, 0, ['US Dollar']
    UNION ALL
    SELECT sold, first(rate * unit_value ORDER BY inverse, conversions DESC, via), steps + 1,
           seen || list(sold) OVER ()
    FROM quotes JOIN units ON via = payment_currency AND NOT list_contains(seen, sold)
    GROUP BY sold, steps, seen
), valued AS (
    SELECT *, if(steps = 0, amount_paid,
                 try_cast(amount_paid * unit_value AS DECIMAL(20, 2))) AS dollars
    FROM payments LEFT JOIN units USING (payment_currency)
)
SELECT from_account, from_bank, count(dollars) AS wire_count,
       count(*) FILTER (steps > 0) AS foreign_wires, sum(dollars) AS total_value,
       count(*) FILTER (unit_value IS NULL) AS unvalued_wires
FROM valued
WHERE dollars BETWEEN 9000 AND 9999 OR unit_value IS NULL
GROUP BY from_account, from_bank
HAVING wire_count >= 3
