SELECT room_type,
       count(*) AS total_bookings,
       count(DISTINCT room_id) AS rooms_used,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
       (round(100 * sum(room_rate) / count(room_rate)) / 100)::DECIMAL(10, 2) AS adr_avg_daily_rate,
       (round(100 * sum(stay_duration_days) / count(stay_duration_days)) / 100)::DECIMAL(10, 2) AS avg_stay_days
FROM stays
GROUP BY room_type
ORDER BY total_revenue DESC NULLS LAST
