-- Every stay's state is looked up anew at the end of each month from the first dated record to the last.
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(last_updated)), max(last_updated), INTERVAL 1 MONTH
    ))) AS as_of
    FROM stay_records
),
known AS (
    SELECT as_of, month_start AS arrival_month, status, total_amount
    FROM full_rows JOIN month_ends ON coalesce(last_updated <= as_of, true)
    WHERE stay_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, stay_id ORDER BY last_updated DESC NULLS LAST, record_no DESC) = 1
),
on_hand AS (
    SELECT arrival_month, as_of, count(*) AS bookings, sum(total_amount) AS revenue
    FROM known
    WHERE arrival_month IS NOT NULL AND coalesce(status NOT IN ('Cancelled', 'NoShow'), true)
    GROUP BY ALL
)
SELECT arrival_month, as_of,
       coalesce(bookings, 0) AS bookings_on_hand,
       coalesce(revenue, 0)::DECIMAL(20, 2) AS revenue_on_hand,
       bookings_on_hand - lag(bookings_on_hand, 1, 0) OVER by_date AS bookings_picked_up,
       (revenue_on_hand - lag(revenue_on_hand, 1, 0) OVER by_date)::DECIMAL(20, 2) AS revenue_picked_up
FROM (SELECT DISTINCT arrival_month, unnest((SELECT list(as_of) FROM month_ends)) AS as_of FROM on_hand)
LEFT JOIN on_hand USING (arrival_month, as_of)
WINDOW by_date AS (PARTITION BY arrival_month ORDER BY as_of)
