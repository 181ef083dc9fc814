SELECT site_id AS hotel_id, sum(return_date - arrival_date)::BIGINT // count(*) AS mean_nights
FROM trips
JOIN assets ON asset_id = room_id AND kind = 'room'
WHERE cancel_date IS NULL AND site_id IN (SELECT asset_id FROM assets WHERE kind = 'hotel')
GROUP BY ALL
