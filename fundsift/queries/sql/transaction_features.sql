SELECT txn_id,
       if(p.amount_paid > -1, ln(greatest(1 + p.amount_paid, 0.000001)), 0) AS log_amount,
       coalesce(p.amount_paid, 0)::DOUBLE AS amount_paid,
       coalesce(p.amount_received, 0)::DOUBLE AS amount_received,
       coalesce(abs(p.amount_paid - p.amount_received), 0)::DOUBLE AS amount_difference,
       if(payment_currency = receiving_currency, 0, 1)::DOUBLE AS currency_mismatch,
       (dense_rank() OVER (ORDER BY payment_currency NULLS LAST) - 1)::DOUBLE
           AS payment_currency_code,
       (dense_rank() OVER (ORDER BY receiving_currency NULLS LAST) - 1)::DOUBLE
           AS receiving_currency_code,
       (dense_rank() OVER (ORDER BY payment_format NULLS LAST) - 1)::DOUBLE AS payment_format_code,
       coalesce(p.from_bank, 0)::DOUBLE AS from_bank,
       coalesce(p.to_bank, 0)::DOUBLE AS to_bank
FROM payments p
