SELECT table_name, column_name, declared_length,
       count(*) FILTER (length(value) > declared_length) AS too_long,
       max(length(value))::INTEGER AS longest
FROM (
    SELECT table_name, unnest(column_names) AS column_name, declared_length
    FROM (VALUES
        ('guest_master', ['gender'], 10),
        ('guest_master', ['phone_number'], 20),
        ('guest_master', ['id_proof_type', 'id_proof_number'], 50),
        ('guest_master', ['first_name', 'last_name', 'city', 'state', 'country'], 100),
        ('guest_master', ['email', 'address_line1', 'address_line2'], 200),
        ('room_master', ['room_status'], 20),
        ('room_master', ['room_type', 'bed_type'], 50),
        ('room_master', ['amenities'], 500),
        ('stay_records', ['status'], 20),
        ('stay_records', ['booking_source', 'payment_mode'], 50)
    ) AS declared(table_name, column_names, declared_length)
)
LEFT JOIN (
    UNPIVOT (
        SELECT 'guest_master' AS table_name, COLUMNS(*)::VARCHAR FROM guest_master
        UNION ALL BY NAME SELECT 'room_master' AS table_name, COLUMNS(*)::VARCHAR FROM room_master
        UNION ALL BY NAME SELECT 'stay_records' AS table_name, COLUMNS(*)::VARCHAR FROM stay_records
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE value
) USING (table_name, column_name)
GROUP BY ALL
