SELECT room_type, month_start,
       stock * day(last_day(month_start)) AS available_room_days,
       coalesce(occupied, 0) AS occupied_room_days,
       (round(10000 * occupied_room_days / available_room_days) / 100)::DECIMAL(10, 2) AS occupancy_pct
FROM (
    SELECT room_type, stock,
           unnest(generate_series(DATE '2025-06-01', DATE '2026-05-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT room_type, count(*) AS stock FROM rooms GROUP BY room_type)
)
LEFT JOIN (
    SELECT room_type, date_trunc('month', day)::DATE AS month_start, count(*) AS occupied
    FROM (SELECT DISTINCT room_type, room_id, day FROM days_in_house WHERE NOT missing_room)
    GROUP BY ALL
) USING (room_type, month_start)
