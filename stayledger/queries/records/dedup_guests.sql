SELECT * EXCLUDE (guest_full_name) FROM guests
