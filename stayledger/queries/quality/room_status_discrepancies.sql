SELECT room_id, room_status,
       count(*) FILTER (status = 'CheckedIn' AND checkout_datetime IS NULL) AS open_stays,
       CASE WHEN open_stays > 0 THEN 'guest_in_unoccupied_room' ELSE 'occupied_without_guest' END AS discrepancy
FROM rooms LEFT JOIN stays USING (room_id)
GROUP BY room_id, room_status
HAVING (translate(trim(room_status, ' '), 'OCUPIED', 'ocupied') = 'occupied') <> (open_stays > 0)
