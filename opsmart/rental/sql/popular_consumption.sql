WITH favourites AS (
    SELECT manufacturer, consumption
    FROM rentals
    JOIN assets ON asset_id = vehicle_id AND assets.kind = 'vehicle'
    JOIN lookups ON lookup_id = model_id AND lookups.kind = 'car_model'
    GROUP BY manufacturer, consumption
    ORDER BY count(*) DESC, manufacturer NULLS FIRST, consumption NULLS FIRST
    LIMIT 7
)
SELECT
    manufacturer,
    (((sum(consumption) * 1000000)::BIGINT // count(consumption)) * 0.000001)::DECIMAL(18, 6)
        AS average_consumption
FROM favourites
GROUP BY manufacturer
HAVING average_consumption BETWEEN 5 AND 15
ORDER BY manufacturer NULLS FIRST
