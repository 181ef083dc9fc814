SELECT trip_id, sum(guest.luggage)::BIGINT AS luggage, '$' || if(luggage > 5, 5 * luggage, 0) AS fee
FROM (SELECT trip_id, unnest(guests) AS guest FROM trips)
WHERE guest.luggage > 0
GROUP BY trip_id
ORDER BY luggage DESC, trip_id
