SELECT month_start,
       count(*) FILTER (side = 'before') AS stays_before,
       count(*) FILTER (side = 'after') AS stays_after,
       coalesce(sum(total_amount) FILTER (side = 'before'), 0)::DECIMAL(20, 2) AS revenue_before,
       coalesce(sum(total_amount) FILTER (side = 'after'), 0)::DECIMAL(20, 2) AS revenue_after,
       (revenue_after - revenue_before)::DECIMAL(20, 2) AS revenue_change
FROM (
    SELECT 'before' AS side, * FROM stays
    UNION ALL SELECT 'after', * FROM updates
    UNION ALL SELECT 'after', * FROM stays ANTI JOIN updates USING (stay_id)
)
WHERE took_place AND month_start IS NOT NULL
GROUP BY month_start
