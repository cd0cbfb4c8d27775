SELECT stay_id, guest_id, room_id, checkin_datetime, checkout_datetime, booking_source, number_of_guests,
       room_rate, extra_charges, discount_amount, total_amount, payment_mode, status, last_updated,
       room_type, stay_duration_hours, run_time AS etl_load_timestamp
FROM (SELECT * FROM clean_stays UNION ALL SELECT * FROM extracted_updates)
QUALIFY run_time = max(run_time) OVER (PARTITION BY stay_id)
