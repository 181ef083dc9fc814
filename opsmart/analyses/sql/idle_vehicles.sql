SELECT asset_id AS vehicle_id, site_id AS office_id
FROM assets
WHERE kind = 'vehicle' AND asset_id NOT IN (SELECT rentals.vehicle_id FROM rentals)
