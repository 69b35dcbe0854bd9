SELECT total, fraud, total - fraud AS legitimate,
       (20000 * fraud + total) // nullif(2 * total, 0) / 100 AS fraud_rate_pct
FROM (SELECT count(*) AS total, count(*) FILTER (is_laundering = 1) AS fraud FROM payments)
