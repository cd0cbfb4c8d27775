SELECT person_id,
       group_size AS guest_ids,
       count(stay_id) AS number_of_visits,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue,
       rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
FROM persons LEFT JOIN stays USING (guest_id)
WHERE group_size > 1
GROUP BY person_id, group_size
