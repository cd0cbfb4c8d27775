SELECT export_date, days_late,
       count(*) AS stay_rows,
       CASE WHEN days_late IS NOT NULL THEN round(
           10000 * sum(count(*)) OVER (PARTITION BY export_date ORDER BY days_late NULLS LAST)
                 / sum(count(*)) OVER (PARTITION BY export_date)
       ) / 100 END::DECIMAL(10, 2) AS covered_pct
FROM (SELECT export_date, (export_date - last_updated)::INTEGER AS days_late FROM stay_updates)
GROUP BY export_date, days_late
