SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY total_revenue DESC, guest_id))::INTEGER AS revenue_rank,
       guest_id, guest_full_name, number_of_visits, total_revenue
FROM (
    SELECT country, guest_id, guest_full_name,
           count(*) AS number_of_visits,
           coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue
    FROM stays
    WHERE NOT missing_guest
    GROUP BY ALL
)
QUALIFY revenue_rank <= 10
