WITH names AS (
    SELECT column_name, (row_number() OVER ())::INTEGER AS position FROM (DESCRIBE payments)
), frequencies AS (
    SELECT column_name, cell, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM payments)
          ON COLUMNS(*) INTO NAME column_name VALUE cell)
    GROUP BY ALL
)
SELECT column_name, position,
       (SELECT count(*) FROM payments) AS total_rows,
       ((SELECT count(*) FROM payments) - coalesce(sum(n), 0))::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(n), 0) AS top_count
FROM names LEFT JOIN frequencies USING (column_name)
GROUP BY column_name, position
