SELECT check_name, issue_count, distinct_keys, issue_count = 0 OR check_name LIKE 'ACTIVE%' AS passed
FROM (
    SELECT 'MISSING GUEST IDs' AS check_name, count(*) AS issue_count, count(DISTINCT [guest_id]) AS distinct_keys
    FROM full_rows WHERE missing_guest
    UNION ALL SELECT 'MISSING ROOM IDs', count(*), count(DISTINCT [room_id]) FROM full_rows WHERE missing_room
    UNION ALL SELECT 'NULL CHECKIN DATES', count(*), NULL FROM full_rows WHERE checkin_datetime IS NULL
    UNION ALL SELECT 'BAD DATE SEQUENCE', count(*), NULL FROM full_rows WHERE checkout_datetime < checkin_datetime
    UNION ALL SELECT 'NEGATIVE TOTAL AMOUNT', count(*), NULL FROM full_rows WHERE total_amount < 0
    UNION ALL SELECT 'ACTIVE STAYS (NO CHECKOUT)', count(*), NULL FROM full_rows WHERE checkout_datetime IS NULL
)
