WITH paired AS (
    SELECT *, count(*) FILTER (payment_currency <> receiving_currency) OVER (
        PARTITION BY from_account, from_bank, payment_currency, receiving_currency
    ) AS same_conversions
    FROM payments
), senders AS (
    SELECT coalesce(sum(is_laundering), 0) > 0 AS fraud,
           count(*) FILTER (amount_paid BETWEEN 9000 AND 9999) >= 3 AS structuring,
           count(*) > 50 AS velocity,
           max(same_conversions) > 5 AS currency_mismatch,
           structuring OR velocity OR currency_mismatch AS "any"
    FROM paired
    GROUP BY from_account, from_bank
), verdicts AS (
    UNPIVOT senders ON COLUMNS(* EXCLUDE fraud) INTO NAME rule VALUE flagged
)
SELECT rule,
       count(*) FILTER (flagged AND fraud) AS tp,
       count(*) FILTER (flagged AND NOT fraud) AS fp,
       count(*) FILTER (NOT flagged AND fraud) AS fn,
       count(*) FILTER (NOT flagged AND NOT fraud) AS tn,
       100 * tp / nullif(tp + fp, 0) AS precision_pct,
       100 * tp / nullif(tp + fn, 0) AS recall_pct
FROM (VALUES ('structuring'), ('velocity'), ('currency_mismatch'), ('any')) rules(rule)
LEFT JOIN verdicts USING (rule)
GROUP BY rule
