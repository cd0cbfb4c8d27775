SELECT 'STG_GUEST_MASTER' AS table_name, count(*) AS row_count, count(*) AS latest_run_rows FROM guest_master
UNION ALL
SELECT 'STG_ROOM_MASTER', count(*), count(*) FROM room_master
UNION ALL
SELECT 'STG_CHECKIN_CHECKOUT', (SELECT count(*) FROM stay_records) + count(*), count(*)
FROM stay_updates
WHERE last_updated > DATE '2026-05-28'
