SELECT
    trip_id,
    person_id AS account_id,
    left(concat_ws(' ', coalesce(first_name, ''), middle_name, coalesce(last_name, '')), 90) AS full_name,
    home.name AS from_city,
    away.name AS to_city,
    if(cancel_date IS NULL, (return_date - arrival_date) || ' days', 'Canceled') AS duration
FROM (SELECT *, unnest(guests) AS guest FROM trips)
JOIN people ON email = guest.email AND people.kind = 'customer'
LEFT JOIN lookups home ON home.lookup_id = people.town_id AND home.kind = 'town'
LEFT JOIN assets room ON room.asset_id = room_id AND room.kind = 'room'
LEFT JOIN assets hotel ON hotel.asset_id = room.site_id AND hotel.kind = 'hotel'
LEFT JOIN lookups away ON away.lookup_id = hotel.town_id AND away.kind = 'town'
ORDER BY full_name, trip_id, account_id
