SELECT grouping(room_type, booking_source, payment_mode)::INTEGER AS total_level,
       room_type, booking_source, payment_mode,
       count(*) AS total_bookings,
       count(DISTINCT room_id) AS rooms_used,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue
FROM stays
GROUP BY CUBE (room_type, booking_source, payment_mode)
HAVING count(*) > 0
