WITH daily_states AS (
    SELECT * FROM stay_records
    WHERE stay_id IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stay_id, last_updated ORDER BY record_no DESC) = 1
),
period_starts AS (
    SELECT * FROM daily_states
    WINDOW by_day AS (PARTITION BY stay_id ORDER BY last_updated)
    QUALIFY row_number() OVER by_day = 1
         OR lag(status) OVER by_day IS DISTINCT FROM status
         OR lag(total_amount) OVER by_day IS DISTINCT FROM total_amount
)
SELECT stay_id, last_updated AS valid_from,
       lead(last_updated) OVER (PARTITION BY stay_id ORDER BY last_updated) AS valid_to,
       status, total_amount
FROM period_starts
