WITH labelled AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY from_account ORDER BY amount_paid DESC NULLS LAST, txn_id
           ) AS place,
           sum(amount_paid) OVER history AS so_far,
           lead(amount_paid) OVER history AS next_amount
    FROM payments
    WHERE is_laundering = 1
    WINDOW history AS (PARTITION BY from_account ORDER BY txn_time NULLS FIRST, txn_id)
), spikes AS (
    SELECT *, lag(amount_paid) OVER history AS previous
    FROM payments
    WINDOW history AS (PARTITION BY from_account ORDER BY txn_time NULLS FIRST, txn_id)
    QUALIFY is_laundering = 1 AND previous > 1000 AND amount_paid > 5 * previous
), senders AS (
    SELECT from_account, from_bank, rank() OVER (ORDER BY sum(is_laundering) DESC) AS place
    FROM payments GROUP BY from_account, from_bank HAVING sum(is_laundering) > 0
)
SELECT 'running_total' AS analysis, txn_id, from_account, from_bank, so_far AS figure FROM labelled
UNION ALL
SELECT 'amount_rank', txn_id, from_account, from_bank, place FROM labelled
UNION ALL (
    SELECT 'spike', txn_id, from_account, from_bank,
           (((amount_paid * 1000000)::HUGEINT * 10000 // (previous * 1000000)::HUGEINT + 5)
               // 10)::DECIMAL(30, 0) * 0.1 AS pct
    FROM spikes ORDER BY pct DESC, txn_id LIMIT 15
) UNION ALL (
    SELECT 'next_wire', txn_id, from_account, from_bank, round(next_amount - amount_paid, 2)
    FROM labelled WHERE next_amount IS NOT NULL
    ORDER BY amount_paid DESC NULLS LAST, txn_id LIMIT 15
) UNION ALL (
    SELECT 'account_rank', NULL, from_account, from_bank, place
    FROM senders ORDER BY place, from_account NULLS FIRST, from_bank NULLS FIRST LIMIT 15
)
