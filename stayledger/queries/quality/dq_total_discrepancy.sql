SELECT stay_id,
       greatest(ceil(stay_duration_days), 1)::BIGINT AS billed_nights,
       total_amount,
       (room_rate * billed_nights + extra_charges - discount_amount)::DECIMAL(20, 2) AS calc_total_amount,
       (total_amount - calc_total_amount)::DECIMAL(20, 2) AS difference
FROM clean_stays
WHERE abs(difference) > 1
