WITH runs AS (
    SELECT export_date, lag(export_date, 1, DATE '2026-05-28') OVER (ORDER BY export_date) AS last_run
    FROM (SELECT DISTINCT export_date FROM stay_updates)
),
row_counts AS (
    SELECT export_date,
           count(*) AS rows_read,
           count(*) FILTER (last_updated > last_run) AS rows_extracted,
           count(*) FILTER (last_updated > last_run AND NOT is_clean) AS rows_dropped
    FROM nightly_rows JOIN runs USING (export_date)
    GROUP BY export_date
),
upserts AS (
    SELECT export_date, stay_id, status, total_amount FROM clean_stays
    UNION ALL
    SELECT export_date, stay_id, status, total_amount
    FROM nightly_rows JOIN runs USING (export_date)
    WHERE is_clean AND last_updated > last_run
    QUALIFY row_number() OVER (PARTITION BY export_date, stay_id ORDER BY last_updated DESC, record_no DESC) = 1
),
effects AS (
    SELECT export_date, stay_id,
           row_number() OVER by_run = 1 AS is_new,
           lag(status) OVER by_run IS DISTINCT FROM status
               OR lag(total_amount) OVER by_run IS DISTINCT FROM total_amount AS differs
    FROM upserts
    WINDOW by_run AS (PARTITION BY stay_id ORDER BY export_date NULLS FIRST)
)
SELECT export_date, rows_read, rows_extracted, rows_dropped,
       count(stay_id) AS stays_upserted,
       count(*) FILTER (is_new) AS audit_inserts,
       count(*) FILTER (differs AND NOT is_new) AS audit_updates,
       ((SELECT count(*) FROM clean_stays) + sum(audit_inserts) OVER (ORDER BY export_date))::BIGINT AS stored_stays
FROM row_counts LEFT JOIN effects USING (export_date)
GROUP BY export_date, rows_read, rows_extracted, rows_dropped
