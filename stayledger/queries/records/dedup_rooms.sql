SELECT DISTINCT room_master.* FROM room_master SEMI JOIN rooms USING (record_no)
