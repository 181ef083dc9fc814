SELECT
    person_id AS account_id,
    trip_id,
    concat(first_name, ' ', last_name) AS full_name,
    trip_days,
    dense_rank() OVER (ORDER BY trip_days DESC) AS rank
FROM (SELECT trip_id, (return_date - arrival_date)::INTEGER AS trip_days, unnest(guests) AS guest FROM trips)
JOIN people ON email = guest.email AND kind = 'customer'
ORDER BY account_id, trip_id
