SELECT key_name, missing_id, count(*) AS stay_rows, count(DISTINCT stay_id) AS stays
FROM (
    SELECT 'guest_id' AS key_name, guest_id AS missing_id, stay_id FROM full_rows WHERE missing_guest
    UNION ALL
    SELECT 'room_id', room_id, stay_id FROM full_rows WHERE missing_room
)
GROUP BY ALL
