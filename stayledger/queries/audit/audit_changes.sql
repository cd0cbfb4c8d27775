SELECT batch.stay_id,
       CASE WHEN stored.stay_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS operation_type,
       stored.status AS old_status, batch.status AS new_status,
       stored.total_amount AS old_total_amount, batch.total_amount AS new_total_amount
FROM updates AS batch LEFT JOIN stays AS stored ON stored.stay_id = batch.stay_id
WHERE stored.stay_id IS NULL
   OR old_status IS DISTINCT FROM new_status
   OR old_total_amount IS DISTINCT FROM new_total_amount
