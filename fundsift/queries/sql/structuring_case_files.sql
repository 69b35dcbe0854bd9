WITH items AS (
    SELECT txn_id, from_account, from_bank,
           row_number() OVER (sender ORDER BY txn_time NULLS FIRST, txn_id) AS item_no,
           txn_time, to_account, amount_paid, payment_currency,
           count(*) OVER sender AS case_wires, sum(amount_paid) OVER sender AS case_total
    FROM payments
    WHERE amount_paid BETWEEN 9000 AND 9999
    WINDOW sender AS (PARTITION BY from_account, from_bank)
), owners AS (
    FROM accounts
    WHERE owner_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_number, bank_id ORDER BY owner_id, owner_name NULLS LAST
    ) = 1
)
SELECT items.*, owner_id, owner_name
FROM items LEFT JOIN owners ON account_number = from_account AND bank_id = from_bank
WHERE case_wires >= 3
