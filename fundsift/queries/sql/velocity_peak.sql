WITH windows AS (
    SELECT from_account, from_bank, txn_time AS peak_end,
           count(*) OVER last_day AS peak_wires, sum(amount_paid) OVER last_day AS peak_amount,
           count(*) OVER (PARTITION BY from_account, from_bank) AS total_wires
    FROM payments
    WHERE txn_time IS NOT NULL
    WINDOW last_day AS (
        PARTITION BY from_account, from_bank ORDER BY epoch_us(txn_time)
        RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
    )
)
FROM windows
WHERE peak_wires > 50
QUALIFY row_number() OVER (
    PARTITION BY from_account, from_bank ORDER BY peak_wires DESC, peak_end
) = 1
