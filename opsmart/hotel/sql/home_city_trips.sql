SELECT person_id AS account_id, email, town.name AS city, count(*) AS trips
FROM (SELECT room_id, unnest(guests) AS guest FROM trips)
JOIN assets room ON room.asset_id = room_id AND room.kind = 'room'
JOIN assets hotel ON hotel.asset_id = room.site_id AND hotel.kind = 'hotel'
JOIN lookups town ON town.lookup_id = hotel.town_id AND town.kind = 'town'
JOIN people ON email = guest.email AND people.town_id = town.lookup_id AND people.kind = 'customer'
GROUP BY ALL
ORDER BY 4 DESC, account_id
