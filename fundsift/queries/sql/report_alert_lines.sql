WITH cases AS (
    SELECT 2 AS section_no, from_account, from_bank, count(*) AS wires,
           round(sum(amount_paid), 2)::DECIMAL(38, 3) AS figure
    FROM payments WHERE amount_paid BETWEEN 9000 AND 9999 GROUP BY ALL HAVING wires >= 3
    UNION ALL BY NAME
    SELECT 3 AS section_no, from_account, from_bank, count(*) AS wires,
           round(sum(amount_paid), 2)::DECIMAL(38, 3) AS figure
    FROM payments GROUP BY ALL HAVING wires > 50
    UNION ALL BY NAME
    SELECT 4 AS section_no, from_account, payment_currency, receiving_currency, count(*) AS wires,
           round(sum(amount_paid), 2)::DECIMAL(38, 3) AS figure
    FROM payments WHERE payment_currency <> receiving_currency GROUP BY ALL HAVING wires > 5
    UNION ALL BY NAME
    SELECT 5 AS section_no, from_account, from_bank, count(*) AS wires,
           round(sum(amount_paid), 2)::DECIMAL(38, 3) AS figure,
           sum(is_laundering)::BIGINT AS fraud_count
    FROM payments GROUP BY ALL HAVING fraud_count > 0
    UNION ALL BY NAME
    SELECT 6 AS section_no, payment_format, count(*) AS wires,
           round((1000000 * sum(is_laundering) // count(*))::DECIMAL(30, 0) * 0.0001, 3) AS figure
    FROM payments GROUP BY ALL
), placed AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY section_no
               ORDER BY if(section_no <= 3, wires, coalesce(fraud_count, figure)) DESC NULLS LAST,
                        from_account NULLS FIRST, from_bank NULLS FIRST, payment_currency,
                        receiving_currency, payment_format NULLS FIRST
           ) AS position,
           'Account ' || coalesce(from_account, 'null') AS account,
           ' | Bank ' || coalesce(from_bank::VARCHAR, 'null') AS bank,
           coalesce(payment_format, 'null') AS channel,
           coalesce(if(figure < 0, '-', '') || format('{:,}', trunc(abs(figure))::HUGEINT)
                    || (figure::VARCHAR)[-4:-2], 'null') AS money,
           if(section_no = 5, (20000 * fraud_count + wires) // (2 * wires) * 0.01, figure) AS rate,
           coalesce(regexp_replace(rate::VARCHAR, '0{1,2}$', ''), 'null') AS rate_text,
           repeat('#', if(section_no = 6 AND rate > 0, floor(rate * 10), 0)::BIGINT) AS bar
    FROM cases
), lines AS (
    SELECT *, '  ' || CASE section_no
        WHEN 2 THEN concat('[ALERT] ', account, bank, ' | ', wires, ' wires | $', money)
        WHEN 3 THEN concat('[ALERT] ', account, bank, format(' | {:,} wires | $', wires), money)
        WHEN 4 THEN concat('[ALERT] ', account, ' | ', payment_currency, ' -> ', receiving_currency,
                           ' | ', wires, ' times | $', money)
        WHEN 5 THEN concat('#', position, ' ', account, bank, ' | Fraud: ', fraud_count,
                           ' | Total: $', money, ' | Risk: ', rate_text, '%')
        ELSE concat(channel, repeat(' ', 15 - length(channel)), ' | ',
                    bar, repeat(' ', 10 - length(bar)), ' | ',
                    rate_text, format('% fraud | {:,} total', wires))
    END AS line_text
    FROM placed
)
SELECT section_no, position, line_text FROM lines
