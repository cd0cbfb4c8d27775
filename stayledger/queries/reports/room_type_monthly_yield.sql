SELECT room_type, month_start,
       stock * day(last_day(month_start)) AS available_room_nights,
       coalesce(sold, 0) AS room_nights_sold,
       coalesce(revenue, 0)::DECIMAL(20, 2) AS room_revenue,
       (round(100 * revenue / sold) / 100)::DECIMAL(20, 2) AS revenue_per_night_sold,
       (round(100 * room_revenue / available_room_nights) / 100)::DECIMAL(20, 2) AS revenue_per_available_night
FROM (
    SELECT room_type, stock,
           unnest(generate_series(DATE '2025-06-01', DATE '2026-05-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT room_type, count(*) AS stock FROM rooms GROUP BY room_type)
)
LEFT JOIN (
    SELECT room_type, date_trunc('month', day)::DATE AS month_start, count(*) AS sold, sum(room_rate) AS revenue
    FROM stays
    JOIN business_days
      ON day >= checkin_date AND day < greatest(coalesce(checkout_date, DATE '2026-05-28'), checkin_date + 1)
    WHERE took_place AND NOT missing_room AND room_rate IS NOT NULL
    GROUP BY ALL
) USING (room_type, month_start)
