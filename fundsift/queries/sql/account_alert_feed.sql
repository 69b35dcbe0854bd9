WITH paired AS (
    SELECT *, count(*) FILTER (payment_currency <> receiving_currency) OVER (
        PARTITION BY from_account, from_bank, payment_currency, receiving_currency
    ) AS same_conversions
    FROM payments
), senders AS (
    SELECT from_account, from_bank,
           count(*) FILTER (amount_paid BETWEEN 9000 AND 9999) >= 3 AS structuring,
           count(*) > 50 AS velocity,
           max(same_conversions) > 5 AS layering,
           coalesce(sum(is_laundering), 0) > 0 AS confirmed,
           structuring::INTEGER + velocity::INTEGER + layering::INTEGER + confirmed::INTEGER
               AS alert_count,
           count(*) AS total_wires, sum(amount_paid) AS total_amount
    FROM paired
    GROUP BY from_account, from_bank
)
SELECT *, coalesce((
    SELECT list_sort(list(DISTINCT owner_id)) FROM accounts
    WHERE account_number = from_account AND bank_id = from_bank AND owner_id IS NOT NULL
), []) AS owner_ids
FROM senders
WHERE alert_count > 0
