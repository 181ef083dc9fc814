SELECT office.asset_id AS office_id, town.name AS town_name, office.parking_places, count(vehicle.code) AS vehicles
FROM (FROM assets WHERE kind = 'vehicle') vehicle
RIGHT JOIN (FROM assets WHERE kind = 'office') office ON office.asset_id = vehicle.site_id
LEFT JOIN lookups town ON town.lookup_id = office.town_id AND town.kind = 'town'
GROUP BY ALL
