SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_versions
FROM (
    SELECT 'guest_master' AS table_name, guest_id AS key_value, to_json(g) AS content
    FROM (SELECT * EXCLUDE (record_no) FROM guest_master) g
    UNION ALL
    SELECT 'room_master', room_id, to_json(r) FROM (SELECT * EXCLUDE (record_no) FROM room_master) r
    UNION ALL
    SELECT 'stay_records', stay_id, to_json(s) FROM (SELECT * EXCLUDE (record_no) FROM stay_records) s
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
