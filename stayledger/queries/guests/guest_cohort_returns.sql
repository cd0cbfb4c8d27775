WITH returns AS (
    SELECT cohort_month,
           date_diff('month', cohort_month, month_start)::INTEGER AS months_later,
           count(DISTINCT guest_id) AS guests,
           coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue
    FROM (SELECT *, min(month_start) OVER (PARTITION BY guest_id) AS cohort_month FROM visits)
    GROUP BY ALL
)
SELECT later.*, (round(10000 * later.guests / cohort.guests) / 100)::DECIMAL(10, 2) AS return_pct
FROM returns AS later JOIN returns AS cohort ON cohort.cohort_month = later.cohort_month AND cohort.months_later = 0
