SELECT
    site_id AS office_id,
    car_class,
    count(*) AS vehicles,
    ((1000 * count(*) // sum(count(*)) OVER (PARTITION BY site_id) + 5) // 10)::BIGINT AS percentage
FROM assets
JOIN lookups ON lookup_id = model_id AND lookups.kind = 'car_model'
WHERE assets.kind = 'vehicle' AND site_id IN (SELECT asset_id FROM assets WHERE kind = 'office')
GROUP BY site_id, car_class
