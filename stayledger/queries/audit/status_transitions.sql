SELECT old_status, status AS new_status,
       count(*) AS changes,
       count(DISTINCT stay_id) AS stays,
       coalesce(sum(total_amount - old_total_amount), 0)::DECIMAL(20, 2) AS amount_change
FROM (
    SELECT *, lag(status) OVER by_age AS old_status, lag(total_amount) OVER by_age AS old_total_amount
    FROM (SELECT DISTINCT * FROM stay_records WHERE stay_id IS NOT NULL)
    WINDOW by_age AS (PARTITION BY stay_id ORDER BY last_updated NULLS FIRST, record_no)
    QUALIFY row_number() OVER by_age > 1
)
WHERE old_status IS DISTINCT FROM status OR old_total_amount IS DISTINCT FROM total_amount
GROUP BY ALL
