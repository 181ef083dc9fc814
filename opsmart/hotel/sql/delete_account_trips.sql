SELECT trip_id, person_id AS account_id, guest.luggage
FROM (SELECT trip_id, unnest(guests) AS guest FROM trips)
LEFT JOIN people ON email = guest.email AND kind = 'customer'
WHERE person_id IS DISTINCT FROM 47
