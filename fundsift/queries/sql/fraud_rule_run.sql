WITH structuring AS (
    SELECT 'structuring' AS rule, from_account, from_bank,
           count(*) AS wire_count, sum(amount_paid) AS total_amount
    FROM payments WHERE amount_paid BETWEEN 9000 AND 9999 GROUP BY ALL HAVING count(*) >= 3
), velocity AS (
    SELECT 'velocity' AS rule, from_account, from_bank,
           count(*) AS wire_count, sum(amount_paid) AS total_amount
    FROM payments GROUP BY ALL HAVING count(*) > 50
), conversions AS (
    SELECT 'currency_mismatch' AS rule, from_account, from_bank, payment_currency,
           receiving_currency, count(*) AS wire_count, sum(amount_paid) AS total_amount
    FROM payments WHERE payment_currency <> receiving_currency GROUP BY ALL HAVING count(*) > 5
), formats AS (
    SELECT 'format_rate' AS rule, payment_format, count(*) AS wire_count,
           sum(is_laundering)::BIGINT AS confirmed_fraud,
           (20000 * confirmed_fraud + sign(confirmed_fraud) * wire_count) // (2 * wire_count) / 100
               AS fraud_rate_pct
    FROM payments GROUP BY payment_format
), cases AS (
    FROM structuring UNION ALL BY NAME FROM velocity
    UNION ALL BY NAME FROM conversions UNION ALL BY NAME FROM formats
)
SELECT rule,
       (row_number() OVER (
           PARTITION BY rule
           ORDER BY if(rule IN ('structuring', 'velocity'), wire_count, NULL) DESC,
                    if(rule = 'currency_mismatch', total_amount, NULL) DESC NULLS LAST,
                    fraud_rate_pct DESC NULLS LAST,
                    from_account NULLS FIRST, from_bank NULLS FIRST, payment_currency,
                    receiving_currency, payment_format NULLS FIRST
       ))::INTEGER AS position,
       from_account, from_bank, payment_currency, receiving_currency, payment_format,
       wire_count, total_amount, confirmed_fraud, fraud_rate_pct
FROM cases
QUALIFY position <= 20 OR rule = 'format_rate'
