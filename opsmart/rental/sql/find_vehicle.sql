WITH asked AS (
    SELECT seq, quantity AS seats, min(town.lookup_id) AS town_id
    FROM requests request
    LEFT JOIN lookups town ON lower(town.name) = lower(request.name) AND town.kind = 'town'
    WHERE request.kind = 'find_vehicle'
    GROUP BY seq, quantity
),
fleet AS (
    SELECT office.town_id, car.seats, office.name AS office_name, car.name AS model_name, vehicle.asset_id
    FROM assets vehicle
    JOIN assets office ON office.asset_id = vehicle.site_id AND office.kind = 'office'
    JOIN lookups car ON car.lookup_id = vehicle.model_id AND car.kind = 'car_model'
    WHERE vehicle.kind = 'vehicle'
)
SELECT
    seq,
    CASE
        WHEN town_id IS NULL THEN 'Invalid Town'
        WHEN asset_id IS NULL THEN 'NO SUCH VEHICLE FOUND'
        ELSE concat(office_name, ' - ', model_name)
    END AS answer
FROM asked
LEFT JOIN fleet USING (town_id, seats)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY office_name NULLS FIRST, asset_id) = 1
