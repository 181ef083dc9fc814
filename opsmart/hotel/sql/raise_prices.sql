SELECT
    asset_id AS room_id,
    site_id AS hotel_id,
    if(site_id IN (5, 7, 9), price::DECIMAL(28, 2) * 1.14, price)::DECIMAL(15, 2) AS price
FROM assets
WHERE kind = 'room'
