SELECT site_id AS hotel_id, asset_id AS room_id, price
FROM assets
WHERE kind = 'room' AND site_id IS NOT NULL AND price IS NOT NULL
QUALIFY dense_rank() OVER (PARTITION BY site_id ORDER BY price DESC) <= 2
