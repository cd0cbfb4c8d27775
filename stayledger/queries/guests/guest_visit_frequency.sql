SELECT guest_id,
       count(*) AS number_of_visits,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue,
       min(checkin_date) AS first_visit,
       max(checkin_date) AS last_visit,
       max(gap)::INTEGER AS longest_gap_days,
       (round(100 * sum(gap) / count(gap)) / 100)::DECIMAL(10, 2) AS avg_gap_days
FROM (SELECT *, checkin_date - lag(checkin_date) OVER (PARTITION BY guest_id ORDER BY checkin_date) AS gap FROM visits)
GROUP BY guest_id
