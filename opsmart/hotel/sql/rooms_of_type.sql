SELECT room.asset_id AS room_id, room.price, site.name AS hotel, town.name AS city
FROM assets room
JOIN assets site ON site.asset_id = room.site_id AND site.kind = 'hotel'
JOIN lookups town ON town.lookup_id = site.town_id AND town.kind = 'town'
WHERE room.kind = 'room' AND room.room_type = 'First Class'
ORDER BY room.price DESC NULLS LAST, room_id
