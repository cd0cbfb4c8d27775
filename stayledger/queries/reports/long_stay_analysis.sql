SELECT room_type,
       count(*) AS stays,
       count(*) FILTER (stay_duration_days > 7) AS long_stays,
       (round(10000 * long_stays / count(*)) / 100)::DECIMAL(10, 2) AS long_stay_pct,
       coalesce(sum(ceil(stay_duration_days)) FILTER (stay_duration_days > 7), 0)::BIGINT AS long_nights,
       coalesce(sum(total_amount) FILTER (stay_duration_days > 7), 0)::DECIMAL(20, 2) AS long_revenue
FROM stays
WHERE stay_duration_days > 0
GROUP BY room_type
