SELECT rental_id, trunc(bill)::BIGINT AS points, bill::DECIMAL(18, 0) AS cash FROM rentals WHERE bill IS NOT NULL
