SELECT client_id, vehicle_id
FROM rentals
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY collection_date DESC, rental_id DESC) = 1
