WITH pays AS (
    SELECT DISTINCT from_account AS payer, to_account AS payee
    FROM payments WHERE from_account <> to_account
), loops AS (
    SELECT a.payer, 2 AS steps FROM pays a JOIN pays b ON b.payer = a.payee AND b.payee = a.payer
    UNION ALL
    SELECT a.payer, 3
    FROM pays a
    JOIN pays b ON b.payer = a.payee
    JOIN pays c ON c.payer = b.payee AND c.payee = a.payer
)
SELECT payer AS account_number, count(*) FILTER (steps = 2) AS two_step_loops,
       count(*) FILTER (steps = 3) AS three_step_loops
FROM loops
GROUP BY payer
