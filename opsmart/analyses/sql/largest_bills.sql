SELECT rental_id, client_id, bill
FROM rentals
WHERE bill IS NOT NULL
ORDER BY bill DESC, rental_id
LIMIT 10
