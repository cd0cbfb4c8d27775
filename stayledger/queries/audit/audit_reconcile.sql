SELECT stay_id, 'UPDATE' AS operation_type,
       stays.status AS old_status, updates.status AS new_status,
       stays.total_amount AS old_total_amount, updates.total_amount AS new_total_amount
FROM stays JOIN updates USING (stay_id)
WHERE old_status IS DISTINCT FROM new_status OR old_total_amount IS DISTINCT FROM new_total_amount
