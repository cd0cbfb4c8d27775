SELECT guest_id, guest_full_name, country,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue_per_guest,
       count(*) AS number_of_visits,
       (round(100 * sum(total_amount) / count(total_amount)) / 100)::DECIMAL(10, 2) AS avg_spend_per_stay,
       (round(100 * sum(stay_duration_days) / count(stay_duration_days)) / 100)::DECIMAL(10, 2) AS avg_stay_days
FROM stays
GROUP BY ALL
ORDER BY total_revenue_per_guest DESC NULLS LAST, guest_id NULLS LAST
LIMIT 10
