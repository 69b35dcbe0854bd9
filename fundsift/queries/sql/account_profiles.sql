WITH profiles AS (
    SELECT from_account, count(amount_paid) AS total_wires,
           coalesce(sum(amount_paid), 0) AS total_amount,
           coalesce(avg(amount_paid), 0)::DOUBLE AS avg_amount,
           coalesce(max(amount_paid), 0) AS max_amount, coalesce(min(amount_paid), 0) AS min_amount,
           coalesce(stddev_samp(amount_paid), 0) AS std_amount,
           count(DISTINCT to_bank) AS unique_banks,
           count(DISTINCT payment_currency) AS unique_currencies,
           avg(if(payment_currency = receiving_currency, 0, 1)) AS mismatch_rate,
           first(payment_format ORDER BY format_uses DESC, payment_format) AS common_format,
           coalesce(sum(amount_received), 0) AS total_received,
           coalesce(sum(is_laundering), 0)::BIGINT AS fraud_count
    FROM (
        SELECT *, count(payment_format) OVER (PARTITION BY from_account, payment_format)
                      AS format_uses
        FROM payments WHERE from_account IS NOT NULL
    )
    GROUP BY from_account
)
SELECT * EXCLUDE (common_format, total_received, fraud_count),
       (dense_rank() OVER (ORDER BY common_format NULLS LAST) - 1)::INTEGER AS format_code,
       common_format, total_received, fraud_count, (fraud_count > 0)::INTEGER AS is_fraud
FROM profiles
