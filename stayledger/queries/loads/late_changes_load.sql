SELECT stay_id, guest_id, room_id, checkin_datetime, checkout_datetime, booking_source, number_of_guests,
       room_rate, extra_charges, discount_amount, total_amount, payment_mode, status, last_updated,
       room_type, stay_duration_hours, run_time AS etl_load_timestamp
FROM described_rows
WHERE is_clean
QUALIFY row_number() OVER (
    PARTITION BY stay_id ORDER BY last_updated DESC NULLS LAST, run_time DESC, record_no DESC
) = 1
