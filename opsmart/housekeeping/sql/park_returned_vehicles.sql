SELECT asset_id AS vehicle_id, coalesce(return_office_id, site_id) AS office_id
FROM assets
LEFT JOIN (FROM rentals WHERE return_office_id IN (SELECT asset_id FROM assets WHERE kind = 'office')) returned
    ON returned.vehicle_id = asset_id
WHERE kind = 'vehicle'
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY return_date DESC, rental_id DESC) = 1
