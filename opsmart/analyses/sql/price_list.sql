SELECT site_id AS hotel_id, beds, price, asset_id AS room_id
FROM assets
WHERE kind = 'room'
ORDER BY hotel_id NULLS FIRST, beds DESC NULLS LAST, price NULLS FIRST, room_id
