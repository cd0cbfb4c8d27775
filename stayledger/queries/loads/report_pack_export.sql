SELECT report, row_count, if(report = 'stay_duration', NULL, coalesce(revenue, 0))::DECIMAL(20, 2) AS control_total
FROM (
    SELECT 'room_type' AS report, count(DISTINCT room_type) AS row_count, sum(total_amount) AS revenue FROM stays
    UNION ALL SELECT 'booking_source', count(DISTINCT [booking_source]), sum(total_amount) FROM stays
    UNION ALL SELECT 'payment_mode', count(DISTINCT [payment_mode]), sum(total_amount) FROM stays
    UNION ALL SELECT 'daily_summary', 1, sum(total_amount) FROM days_in_house WHERE day = DATE '2026-05-28'
    UNION ALL SELECT 'stay_duration', 1, NULL
    UNION ALL
    SELECT 'top_guests', count(*), sum(revenue)
    FROM (SELECT sum(total_amount) AS revenue FROM stays GROUP BY guest_id ORDER BY revenue DESC NULLS LAST LIMIT 10)
)
