SELECT guest_full_name, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM stays
GROUP BY guest_full_name
ORDER BY revenue DESC NULLS LAST
