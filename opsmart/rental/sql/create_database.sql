WITH towns AS (
    SELECT lookup_id AS id, 'loaded' AS outcome FROM lookups WHERE kind = 'town'
),
cars AS (
    SELECT
        lookup_id AS id,
        CASE
            WHEN manufacturer IS NULL OR name IS NULL THEN 'not_null'
            WHEN seats < 0 THEN 'check'
            ELSE 'loaded'
        END AS outcome
    FROM lookups
    WHERE kind = 'car_model'
),
clients AS (
    SELECT
        person_id AS id,
        CASE
            WHEN first_name IS NULL OR last_name IS NULL THEN 'not_null'
            WHEN gender NOT IN ('M', 'F') THEN 'check'
            ELSE 'loaded'
        END AS outcome
    FROM people
    WHERE kind = 'customer'
),
offices AS (
    SELECT
        asset_id AS id,
        CASE
            WHEN town_id IS NULL THEN 'not_null'
            WHEN parking_places < 0 THEN 'check'
            WHEN town_id IN (SELECT id FROM towns) THEN 'loaded'
            ELSE 'foreign_key'
        END AS outcome
    FROM assets
    WHERE kind = 'office'
),
vehicles AS (
    SELECT
        asset_id AS id,
        CASE
            WHEN model_id IS NULL OR site_id IS NULL THEN 'not_null'
            WHEN mileage < 0 THEN 'check'
            WHEN cars.outcome = 'loaded' AND offices.outcome = 'loaded' THEN 'loaded'
            ELSE 'foreign_key'
        END AS outcome
    FROM assets
    LEFT JOIN cars ON cars.id = model_id
    LEFT JOIN offices ON offices.id = site_id
    WHERE kind = 'vehicle'
)
SELECT
    'rental' AS entity,
    rental_id AS row_id,
    CASE
        WHEN total_mileage < 0 THEN 'check'
        WHEN clients.outcome = 'loaded' AND towns.outcome = 'loaded' AND vehicles.outcome = 'loaded'
            AND collected.outcome = 'loaded' AND (return_office_id IS NULL OR returned.outcome = 'loaded')
            THEN 'loaded'
        ELSE 'foreign_key'
    END AS outcome
FROM rentals
LEFT JOIN clients ON clients.id = client_id
LEFT JOIN towns ON towns.id = town_id
LEFT JOIN vehicles ON vehicles.id = vehicle_id
LEFT JOIN offices collected ON collected.id = collection_office_id
LEFT JOIN offices returned ON returned.id = return_office_id
UNION ALL SELECT 'town', * FROM towns
UNION ALL SELECT 'car_model', * FROM cars
UNION ALL SELECT 'customer', * FROM clients
UNION ALL SELECT 'office', * FROM offices
UNION ALL SELECT 'vehicle', * FROM vehicles
