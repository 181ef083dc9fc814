SELECT asset_id AS room_id, site_id AS hotel_id, beds
FROM assets
ANTI JOIN trips
    ON trips.room_id = asset_id AND cancel_date IS NULL AND DATE '2017-04-24' BETWEEN arrival_date AND return_date
WHERE kind = 'room'
