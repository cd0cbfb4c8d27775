SELECT room_type,
       count(*) AS total_bookings,
       count(DISTINCT room_id) AS rooms_used,
       sum(total_amount)::DECIMAL(20, 2) AS revenue,
       coalesce(round(100 * sum(room_rate) / count(room_rate)) / 100, 0)::DECIMAL(10, 2) AS adr_avg_daily_rate
FROM clean_stays
GROUP BY room_type
ORDER BY revenue DESC
