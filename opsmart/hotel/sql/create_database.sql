WITH towns AS (
    SELECT lookup_id AS id, if(name IS NULL OR country_code IS NULL, 'not_null', 'loaded') AS outcome
    FROM lookups
    WHERE kind = 'town'
),
hotels AS (
    SELECT
        asset_id AS id,
        CASE
            WHEN name IS NULL OR town_id IS NULL THEN 'not_null'
            WHEN towns.outcome = 'loaded' THEN 'loaded'
            ELSE 'foreign_key'
        END AS outcome
    FROM assets
    LEFT JOIN towns ON towns.id = town_id
    WHERE kind = 'hotel'
),
rooms AS (
    SELECT
        asset_id AS id,
        CASE
            WHEN price IS NULL OR room_type IS NULL OR beds IS NULL THEN 'not_null'
            WHEN site_id IS NULL OR hotels.outcome = 'loaded' THEN 'loaded'
            ELSE 'foreign_key'
        END AS outcome
    FROM assets
    LEFT JOIN hotels ON hotels.id = site_id
    WHERE kind = 'room'
),
accounts AS (
    SELECT
        person_id AS id,
        email,
        CASE
            WHEN first_name IS NULL OR last_name IS NULL OR birth_date IS NULL THEN 'not_null'
            WHEN town_id IS NULL OR towns.outcome = 'loaded' THEN 'loaded'
            ELSE 'foreign_key'
        END AS outcome
    FROM people
    LEFT JOIN towns ON towns.id = town_id
    WHERE kind = 'customer'
),
bookings AS (
    SELECT
        trip_id AS id,
        CASE
            WHEN book_date >= arrival_date OR arrival_date >= return_date THEN 'check'
            WHEN room_id IS NULL OR rooms.outcome = 'loaded' THEN 'loaded'
            ELSE 'foreign_key'
        END AS outcome
    FROM trips
    LEFT JOIN rooms ON rooms.id = room_id
),
parties AS (
    SELECT trip_id AS id, count(DISTINCT email) AS loaded
    FROM (SELECT trip_id, unnest(guests) AS guest FROM trips)
    JOIN accounts ON email = guest.email AND outcome = 'loaded'
    WHERE guest.luggage >= 0
    GROUP BY trip_id
)
SELECT 'trip' AS entity, id AS row_id, outcome, if(outcome = 'loaded', coalesce(loaded, 0), NULL) AS guests_loaded
FROM bookings LEFT JOIN parties USING (id)
UNION ALL SELECT 'town', id, outcome, NULL FROM towns
UNION ALL SELECT 'hotel', id, outcome, NULL FROM hotels
UNION ALL SELECT 'room', id, outcome, NULL FROM rooms
UNION ALL SELECT 'customer', id, outcome, NULL FROM accounts
