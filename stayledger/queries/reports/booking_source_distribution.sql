SELECT booking_source,
       count(*) AS total_bookings,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
       (round(10000 * count(*) / (SELECT count(*) FROM stays)) / 100)::DECIMAL(10, 2) AS booking_pct
FROM stays
GROUP BY booking_source
ORDER BY total_bookings DESC
