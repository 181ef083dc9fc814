SELECT home.country_code AS from_country, away.country_code AS to_country, count(*) AS guests
FROM (SELECT room_id, unnest(guests) AS guest FROM trips)
JOIN people ON email = guest.email AND people.kind = 'customer'
JOIN lookups home ON home.lookup_id = people.town_id AND home.kind = 'town'
JOIN assets room ON room.asset_id = room_id AND room.kind = 'room'
JOIN assets hotel ON hotel.asset_id = room.site_id AND hotel.kind = 'hotel'
JOIN lookups away ON away.lookup_id = hotel.town_id AND away.kind = 'town'
GROUP BY ALL
