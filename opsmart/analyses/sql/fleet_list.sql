SELECT asset_id AS vehicle_id, manufacturer, lookups.name AS model_name, seats
FROM assets
JOIN lookups ON lookup_id = model_id AND lookups.kind = 'car_model'
WHERE assets.kind = 'vehicle'
