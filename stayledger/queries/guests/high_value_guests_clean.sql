SELECT guest_id, guest_full_name,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue_per_guest,
       count(*) AS number_of_visits,
       (round(100 * sum(total_amount) / count(*)) / 100)::DECIMAL(10, 2) AS avg_spend_per_stay
FROM clean_stays
GROUP BY ALL
ORDER BY total_revenue_per_guest DESC, guest_id
LIMIT 10
