WITH bookings AS (
    SELECT stay_id, room_id, checkin_datetime, coalesce(checkout_datetime, run_time) AS ends_at
    FROM stays
    WHERE took_place AND room_id IS NOT NULL AND checkin_datetime < ends_at
)
SELECT stay_id, room_id, checkin_datetime, holder.ends_at AS taken_until, holder.stay_id AS blocking_stay_id
FROM (
    SELECT *, max({'ends_at': ends_at, 'stay_id': stay_id}) OVER earlier AS holder
    FROM bookings
    WINDOW earlier AS (
        PARTITION BY room_id ORDER BY checkin_datetime, stay_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
WHERE checkin_datetime < holder.ends_at
