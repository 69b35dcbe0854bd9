WITH paired AS (
    SELECT *, count(*) FILTER (payment_currency <> receiving_currency) OVER (
        PARTITION BY from_account, from_bank, payment_currency, receiving_currency
    ) AS same_conversions
    FROM payments
), senders AS (
    SELECT coalesce(sum(is_laundering), 0) > 0 AS fraud,
           count(*) FILTER (amount_paid BETWEEN 9000 AND 9999) AS structuring,
           count(*) AS velocity,
           max(same_conversions) AS currency_mismatch
    FROM paired
    GROUP BY from_account, from_bank
), counts AS (
    UNPIVOT senders ON COLUMNS(* EXCLUDE fraud) INTO NAME rule VALUE n
)
SELECT rule, threshold, count(*) AS flagged, count(*) FILTER (fraud) AS caught,
       100 * caught / flagged AS precision_pct,
       100 * caught / (SELECT nullif(count(*), 0) FROM senders WHERE fraud) AS recall_pct
FROM (SELECT DISTINCT rule, n AS threshold FROM counts WHERE n > 0) JOIN counts USING (rule)
WHERE n >= threshold
GROUP BY rule, threshold
