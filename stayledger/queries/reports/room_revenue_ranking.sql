SELECT room_id, rooms.room_type,
       count(stay_id) AS total_bookings,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue,
       (round(100 * sum(room_rate) / count(room_rate)) / 100)::DECIMAL(10, 2) AS adr_avg_daily_rate,
       rank() OVER (PARTITION BY rooms.room_type ORDER BY total_revenue DESC) AS revenue_rank
FROM rooms LEFT JOIN stays USING (room_id)
GROUP BY room_id, rooms.room_type
