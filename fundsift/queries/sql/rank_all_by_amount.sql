SELECT txn_id, from_account, from_bank, amount_paid, payment_format, txn_time,
       row_number() OVER (PARTITION BY from_account ORDER BY amount_paid DESC NULLS LAST, txn_id)
           AS rank_by_amount
FROM payments
