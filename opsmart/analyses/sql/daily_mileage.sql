SELECT rental_id, total_mileage // nullif(return_date::DATE - collection_date::DATE, 0) AS daily_mileage
FROM rentals
