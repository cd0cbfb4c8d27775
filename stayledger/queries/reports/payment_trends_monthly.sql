WITH monthly AS (
    SELECT month_start, payment_mode,
           count(*) AS total_transactions,
           coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_amount_collected,
           (round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY month_start)) / 100)
               ::DECIMAL(10, 2) AS transaction_pct
    FROM stays
    WHERE checkin_datetime IS NOT NULL
    GROUP BY month_start, payment_mode
)
SELECT monthly.*, (monthly.total_amount_collected - earlier.total_amount_collected)::DECIMAL(20, 2) AS amount_change
FROM monthly
LEFT JOIN monthly AS earlier
       ON earlier.payment_mode IS NOT DISTINCT FROM monthly.payment_mode
      AND earlier.month_start + INTERVAL 1 MONTH = monthly.month_start
