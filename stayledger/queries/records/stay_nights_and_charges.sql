SELECT stay_id,
       stay_duration_days,
       CASE WHEN stay_duration_days > 0 THEN ceil(stay_duration_days)::BIGINT ELSE 1 END AS billed_nights,
       (room_rate * billed_nights + extra_charges - discount_amount)::DECIMAL(20, 2) AS calc_total_amount,
       total_amount
FROM stays
