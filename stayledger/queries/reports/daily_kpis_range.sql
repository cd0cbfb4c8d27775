SELECT day AS run_date,
       available AS total_rooms_available,
       occupied AS rooms_occupied,
       coalesce(floor(10000 * occupied / nullif(available, 0) + 0.5) / 100, 0)::DECIMAL(20, 2) AS occupancy_rate_pct,
       revenue::DECIMAL(20, 2) AS total_revenue,
       in_house AS active_stays,
       (SELECT count(*) FROM stays WHERE checkin_date = day) AS check_ins_today,
       coalesce(floor(100 * revenue / nullif(occupied, 0) + 0.5) / 100, 0)::DECIMAL(20, 2) AS avg_revenue_per_room
FROM (
    SELECT day,
           (SELECT count(*) FROM room_master) AS available,
           count(DISTINCT room_id) AS occupied,
           coalesce(sum(total_amount), 0) AS revenue,
           count(stay_id) AS in_house
    FROM business_days LEFT JOIN days_in_house USING (day)
    GROUP BY day
)
