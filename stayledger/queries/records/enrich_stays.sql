SELECT stay_id, guest_id, guest_full_name, gender, email, city, country,
       room_id, room_type, bed_type, floor_number, amenities,
       checkin_datetime, checkout_datetime, stay_duration_hours, stay_duration_days, booking_source, number_of_guests,
       room_rate, extra_charges, discount_amount, total_amount, payment_mode, status, last_updated
FROM stays
