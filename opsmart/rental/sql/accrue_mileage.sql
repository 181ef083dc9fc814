WITH applied AS (
    SELECT DISTINCT seq, vehicle_id, coalesce(new_row.total_mileage, 0) AS driven
    FROM requests
    JOIN rentals USING (rental_id)
    WHERE kind = 'update_rental' AND driven >= 0
)
SELECT
    asset_id AS vehicle_id,
    count(seq) AS updates,
    coalesce(sum(driven), 0)::BIGINT AS added,
    assets.mileage + added AS mileage
FROM assets
LEFT JOIN applied ON applied.vehicle_id = asset_id
WHERE kind = 'vehicle'
GROUP BY asset_id, assets.mileage
