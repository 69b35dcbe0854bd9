SELECT is_laundering, count(*) AS count FROM payments WHERE is_laundering IS NOT NULL GROUP BY ALL
