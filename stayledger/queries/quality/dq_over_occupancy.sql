SELECT stay_id, room_id, number_of_guests, max_occupancy, number_of_guests::BIGINT - max_occupancy AS excess_guests
FROM stays JOIN rooms USING (room_id)
WHERE took_place AND number_of_guests > max_occupancy
