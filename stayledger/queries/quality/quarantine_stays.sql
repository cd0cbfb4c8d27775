SELECT stay_id, guest_id, room_id, checkin_datetime, checkout_datetime, booking_source, number_of_guests,
       room_rate, extra_charges, discount_amount, total_amount, payment_mode, status, last_updated, record_no,
       concat_ws(
           ',',
           CASE WHEN stay_id IS NULL THEN 'null_stay_id' END,
           CASE WHEN missing_guest THEN 'missing_guest' END,
           CASE WHEN missing_room THEN 'missing_room' END,
           CASE WHEN checkin_datetime IS NULL THEN 'null_checkin' END,
           CASE WHEN total_amount IS NULL THEN 'null_total' END,
           CASE WHEN total_amount < 0 THEN 'negative_total' END
       ) AS reasons
FROM full_rows
WHERE NOT is_clean
