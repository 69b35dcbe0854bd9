WITH cells(column_name, category) AS (
    SELECT 'payment_currency', payment_currency FROM payments
    UNION ALL SELECT 'receiving_currency', receiving_currency FROM payments
    UNION ALL SELECT 'payment_format', payment_format FROM payments
)
SELECT column_name, category,
       (row_number() OVER (PARTITION BY column_name ORDER BY category NULLS LAST) - 1)::INTEGER
           AS code,
       count(*) AS wires
FROM cells
GROUP BY column_name, category
