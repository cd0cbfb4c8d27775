SELECT record_no, stay_id,
       CASE WHEN row_number() OVER written = 1 THEN 'INSERT' ELSE 'UPDATE' END AS operation_type,
       lag(status) OVER written AS old_status, status AS new_status,
       lag(total_amount) OVER written AS old_total_amount, total_amount AS new_total_amount
FROM (SELECT DISTINCT record_no, stay_id, status, total_amount FROM full_rows WHERE is_clean)
WINDOW written AS (PARTITION BY stay_id ORDER BY record_no)
QUALIFY operation_type = 'INSERT'
     OR old_status IS DISTINCT FROM new_status
     OR old_total_amount IS DISTINCT FROM new_total_amount
