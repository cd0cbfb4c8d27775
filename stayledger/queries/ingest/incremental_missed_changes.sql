SELECT delivered.stay_id,
       CASE WHEN stored.stay_id IS NULL THEN 'never_loaded' ELSE 'stale' END AS reason,
       delivered.last_updated, delivered.export_date,
       stored.status AS stored_status, delivered.status AS delivered_status,
       stored.total_amount AS stored_total_amount, delivered.total_amount AS delivered_total_amount
FROM updates AS delivered LEFT JOIN stays AS stored ON stored.stay_id = delivered.stay_id
WHERE coalesce(delivered.last_updated <= DATE '2026-05-28', true)
  AND (
      stored.stay_id IS NULL
      OR (stored.last_updated IS NULL OR delivered.last_updated >= stored.last_updated)
         AND (delivered.status IS DISTINCT FROM stored.status
              OR delivered.total_amount IS DISTINCT FROM stored.total_amount)
  )
