SELECT room_type, sum(total_amount)::DECIMAL(20, 2) AS revenue FROM stays GROUP BY room_type
