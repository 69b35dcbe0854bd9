SELECT txn_time::DATE AS txn_date,
       count(*) AS total_transactions, sum(is_laundering)::BIGINT AS confirmed_fraud,
       round(sum(amount_paid), 2)::DECIMAL(38, 2) AS total_volume,
       round(((sum(amount_paid) * 1000000)::HUGEINT // count(amount_paid))::DECIMAL(30, 0)
             * 0.000001, 2)::DECIMAL(38, 2) AS avg_transaction,
       count(DISTINCT from_account) AS unique_accounts, count(DISTINCT from_bank) AS unique_banks,
       (200000 * confirmed_fraud + sign(confirmed_fraud) * count(*)) // (2 * count(*)) / 1000
           AS fraud_rate_pct
FROM payments
GROUP BY txn_date
