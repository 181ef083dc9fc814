WITH calls AS (
    SELECT DISTINCT seq, rental_id, new_row, coalesce(new_row.total_mileage >= 0, true) AS sound
    FROM requests
    WHERE kind = 'update_rental'
),
winners AS (
    FROM calls WHERE sound QUALIFY seq = max(seq) OVER (PARTITION BY rental_id)
)
SELECT
    rental_id,
    if(seq IS NULL, rentals.bill, new_row.bill) AS bill,
    if(seq IS NULL, rentals.total_mileage, new_row.total_mileage) AS total_mileage,
    (SELECT count(*) FROM calls WHERE calls.rental_id = rentals.rental_id AND calls.sound) AS applied,
    (SELECT count(*) FROM calls WHERE calls.rental_id = rentals.rental_id AND NOT calls.sound) AS rejected
FROM rentals
LEFT JOIN winners USING (rental_id)
