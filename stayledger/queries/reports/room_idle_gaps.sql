WITH arrivals AS (
    SELECT room_type, checkin_datetime, max(coalesce(checkout_datetime, run_time)) OVER earlier AS taken_until
    FROM stays
    WHERE took_place AND room_id IS NOT NULL AND checkin_datetime < coalesce(checkout_datetime, run_time)
    WINDOW earlier AS (
        PARTITION BY room_id ORDER BY checkin_datetime, stay_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT room_type,
       count(*) AS turnovers,
       (round(10000 * count(*) FILTER (same_day) / count(*)) / 100)::DECIMAL(10, 2) AS same_day_pct,
       (round(sum(idle) / (36 * count(*))) / 100)::DECIMAL(10, 2) AS avg_idle_hours,
       (round(max(idle) / 36) / 100)::DECIMAL(10, 2) AS longest_idle_hours
FROM (
    SELECT room_type,
           taken_until::DATE = checkin_datetime::DATE AS same_day,
           date_diff('second', date_trunc('second', taken_until), date_trunc('second', checkin_datetime)) AS idle
    FROM arrivals
    WHERE checkin_datetime >= taken_until
)
GROUP BY room_type
