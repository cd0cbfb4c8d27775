SELECT available AS total_rooms_available,
       occupied AS rooms_occupied_today,
       (round(10000 * occupied / nullif(available, 0)) / 100)::DECIMAL(20, 2) AS occupancy_rate_pct,
       revenue::DECIMAL(20, 2) AS total_revenue_generated,
       (round(100 * revenue / nullif(occupied, 0)) / 100)::DECIMAL(20, 2) AS avg_revenue_per_occupied_room
FROM (
    SELECT (SELECT count(*) FROM room_master) AS available,
           count(DISTINCT room_id) AS occupied,
           coalesce(sum(total_amount), 0) AS revenue
    FROM clean_stays
    WHERE checkin_date = DATE '2026-05-28'
)
