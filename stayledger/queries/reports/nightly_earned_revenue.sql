WITH billed AS (
    SELECT checkin_date,
           greatest(coalesce(checkout_date, DATE '2026-05-28') - checkin_date, 1) AS nights,
           checkin_date + nights::INTEGER AS departure,
           (100 * total_amount)::BIGINT AS cents
    FROM stays
    WHERE took_place AND checkin_date IS NOT NULL AND total_amount IS NOT NULL
)
SELECT day AS night_date,
       count(cents) AS stay_nights,
       (coalesce(sum(cents // nights + if(day = checkin_date, cents % nights, 0)), 0)::BIGINT * 0.01)
           ::DECIMAL(20, 2) AS earned_revenue
FROM business_days LEFT JOIN billed ON day >= checkin_date AND day < departure
GROUP BY day
