SELECT *
FROM stay_records
WHERE stay_id IS NOT NULL
  AND guest_id IN (SELECT guest_id FROM guest_master)
  AND room_id IN (SELECT room_id FROM room_master)
  AND checkin_datetime IS NOT NULL
  AND total_amount >= 0
