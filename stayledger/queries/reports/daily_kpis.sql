SELECT (SELECT count(*) FROM room_master) AS total_rooms_available,
       count(DISTINCT room_id) AS rooms_occupied,
       coalesce(floor(10000 * rooms_occupied / (SELECT nullif(count(*), 0) FROM room_master) + 0.5) / 100, 0)
           ::DECIMAL(20, 2) AS occupancy_rate_pct,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue,
       count(*) AS active_stays,
       (SELECT count(*) FROM stays WHERE checkin_date = DATE '2026-05-28') AS check_ins_today,
       coalesce(floor(100 * total_revenue / nullif(rooms_occupied, 0) + 0.5) / 100, 0)
           ::DECIMAL(20, 2) AS avg_revenue_per_room
FROM days_in_house
WHERE day = DATE '2026-05-28'
