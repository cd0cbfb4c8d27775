SELECT payment_mode,
       count(*) AS total_transactions,
       sum(total_amount)::DECIMAL(20, 2) AS total_amount_collected,
       (round(100 * sum(total_amount) / count(total_amount)) / 100)::DECIMAL(10, 2) AS avg_transaction_value
FROM stays
GROUP BY payment_mode
ORDER BY total_amount_collected DESC NULLS LAST
