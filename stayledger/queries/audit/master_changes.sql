WITH cells AS (
    SELECT 'guest_master' AS table_name, guest_id AS key_value, age, record_no, column_name, value
    FROM (
        SELECT DISTINCT guest_id, registration_date AS age, record_no, COLUMNS(* EXCLUDE (guest_id, record_no))::VARCHAR
        FROM guest_master
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (guest_id, age, record_no))))
    UNION ALL
    SELECT 'room_master', room_id, age, record_no, column_name, value
    FROM (
        SELECT DISTINCT room_id, last_cleaned_date AS age, record_no, COLUMNS(* EXCLUDE (room_id, record_no))::VARCHAR
        FROM room_master
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (room_id, age, record_no))))
)
SELECT table_name, key_value, record_no, column_name, lag(value) OVER by_age AS old_value, value AS new_value
FROM cells
WHERE key_value IS NOT NULL AND column_name NOT IN ('registration_date', 'last_cleaned_date')
WINDOW by_age AS (PARTITION BY table_name, key_value, column_name ORDER BY age NULLS FIRST, record_no)
QUALIFY row_number() OVER by_age > 1 AND old_value IS DISTINCT FROM new_value
