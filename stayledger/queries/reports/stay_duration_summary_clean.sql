SELECT (round(100 * sum(stay_duration_days) / count(*)) / 100)::DECIMAL(10, 2) AS avg_length_of_stay_days,
       min(stay_duration_days) AS min_stay_duration_days,
       max(stay_duration_days) AS max_stay_duration_days,
       sum(ceil(stay_duration_days))::BIGINT AS total_guest_nights
FROM clean_stays
WHERE stay_duration_days > 0
