SELECT available AS total_rooms_available,
       occupied AS rooms_occupied,
       coalesce(floor(10000 * occupied / nullif(available, 0) + 0.5) / 100, 0)::DECIMAL(20, 2) AS occupancy_rate_pct,
       revenue::DECIMAL(20, 2) AS total_revenue,
       arrivals AS check_ins_today,
       coalesce(floor(100 * revenue / nullif(occupied, 0) + 0.5) / 100, 0)::DECIMAL(20, 2) AS avg_revenue_per_room
FROM (
    SELECT (SELECT count(*) FROM room_master) AS available,
           count(DISTINCT room_id) FILTER (took_place AND coalesce(checkout_date >= DATE '2026-05-28', true))
               AS occupied,
           coalesce(sum(total_amount) FILTER (checkin_date = DATE '2026-05-28'), 0) AS revenue,
           count(*) FILTER (checkin_date = DATE '2026-05-28') AS arrivals
    FROM clean_stays
    WHERE checkin_date <= DATE '2026-05-28'
)
