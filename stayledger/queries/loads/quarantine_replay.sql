-- A row is released when the later of its two ids arrives, unless it has a fault that no master can mend.
WITH guest_arrivals AS (SELECT guest_id, min(export_date) AS guest_on FROM guest_updates GROUP BY guest_id),
room_arrivals AS (SELECT room_id, min(export_date) AS room_on FROM room_updates GROUP BY room_id),
judged AS (
    SELECT DISTINCT record_no, stay_id, status, total_amount, is_clean,
           dense_rank() OVER (PARTITION BY stay_id ORDER BY last_updated NULLS FIRST, record_no) AS standing,
           CASE WHEN stay_id IS NOT NULL AND checkin_datetime IS NOT NULL AND total_amount >= 0
                     AND (NOT missing_guest OR guest_on IS NOT NULL) AND (NOT missing_room OR room_on IS NOT NULL)
                THEN greatest(CASE WHEN missing_guest THEN guest_on END, CASE WHEN missing_room THEN room_on END)
           END AS released_on
    FROM full_rows LEFT JOIN guest_arrivals USING (guest_id) LEFT JOIN room_arrivals USING (room_id)
),
usable AS (SELECT * FROM judged WHERE is_clean OR released_on IS NOT NULL),
finally_stored AS (SELECT * FROM usable QUALIFY standing = max(standing) OVER (PARTITION BY stay_id))
SELECT q.record_no, q.stay_id, q.released_on,
       CASE WHEN q.released_on IS NULL THEN 'held'
            WHEN EXISTS (FROM usable u WHERE u.stay_id = q.stay_id AND u.standing > q.standing
                                         AND (u.is_clean OR u.released_on <= q.released_on)) THEN 'superseded'
            WHEN EXISTS (FROM usable u WHERE u.stay_id = q.stay_id
                                         AND (u.is_clean OR u.released_on < q.released_on)) THEN 'replaced'
            ELSE 'inserted'
       END AS outcome,
       s.status AS stored_status, s.total_amount AS stored_total_amount
FROM judged q LEFT JOIN finally_stored s ON s.stay_id = q.stay_id
WHERE NOT q.is_clean
