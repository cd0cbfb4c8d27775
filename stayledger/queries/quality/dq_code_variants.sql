SELECT column_name, spelling,
       first_value(spelling) OVER (
           PARTITION BY column_name,
                        translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           ORDER BY count(*) DESC, spelling
       ) AS usual_spelling,
       count(*) AS stays,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue
FROM (UNPIVOT stays ON status, booking_source, payment_mode INTO NAME column_name VALUE spelling)
GROUP BY column_name, spelling
QUALIFY spelling <> usual_spelling
