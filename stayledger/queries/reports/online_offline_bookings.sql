SELECT month_start, channel,
       count(*) AS total_bookings,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue,
       (round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY month_start)) / 100)::DECIMAL(10, 2) AS booking_pct
FROM (
    SELECT *,
           translate(trim(booking_source, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS code,
           CASE
               WHEN code IN ('online', 'ota', 'mobile app') THEN 'Online'
               WHEN code <> '' THEN 'Offline'
               ELSE 'Unknown'
           END AS channel
    FROM stays
    WHERE checkin_datetime IS NOT NULL
)
GROUP BY month_start, channel
