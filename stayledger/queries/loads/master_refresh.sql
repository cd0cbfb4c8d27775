-- The masters count as the oldest export.
WITH present_guests AS (
    SELECT *, coalesce(trim(first_name, E' \t\r\n') || ' ' || trim(last_name, E' \t\r\n'), 'Unknown') AS full_name
    FROM (FROM guest_master UNION ALL BY NAME FROM guest_updates)
    QUALIFY row_number() OVER (
        PARTITION BY guest_id ORDER BY export_date DESC NULLS LAST, registration_date DESC NULLS LAST, record_no DESC
    ) = 1
),
present_rooms AS (
    SELECT *
    FROM (FROM room_master UNION ALL BY NAME FROM room_updates)
    QUALIFY row_number() OVER (
        PARTITION BY room_id ORDER BY export_date DESC NULLS LAST, last_cleaned_date DESC NULLS LAST, record_no DESC
    ) = 1
)
SELECT s.stay_id, s.guest_id, coalesce(g.full_name, 'Unknown') AS guest_full_name, g.gender, g.email, g.city, g.country,
       s.room_id, coalesce(r.room_type, 'Unknown') AS room_type, coalesce(r.bed_type, 'Unknown') AS bed_type,
       r.floor_number, coalesce(r.amenities, '') AS amenities, s.total_amount, s.status, s.last_updated,
       CASE WHEN (s.guest_full_name, s.gender, s.email, s.city, s.country,
                  s.room_type, s.bed_type, s.floor_number, s.amenities) IS DISTINCT FROM
                 (coalesce(g.full_name, 'Unknown'), g.gender, g.email, g.city, g.country,
                  coalesce(r.room_type, 'Unknown'), coalesce(r.bed_type, 'Unknown'), r.floor_number,
                  coalesce(r.amenities, ''))
            THEN TIMESTAMP '2026-06-03 00:00:00' ELSE s.run_time
       END AS etl_load_timestamp
FROM stays s
LEFT JOIN present_guests g ON g.guest_id = s.guest_id
LEFT JOIN present_rooms r ON r.room_id = s.room_id
