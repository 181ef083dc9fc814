WITH winners AS (
    SELECT person_id, email, town.country_code AS visited, count(*) AS visits
    FROM (SELECT room_id, unnest(guests) AS guest FROM trips)
    JOIN people ON email = guest.email AND people.kind = 'customer'
    JOIN assets room ON room.asset_id = room_id AND room.kind = 'room'
    JOIN assets hotel ON hotel.asset_id = room.site_id AND hotel.kind = 'hotel'
    JOIN lookups town ON town.lookup_id = hotel.town_id AND town.kind = 'town'
    GROUP BY person_id, email, visited
    QUALIFY row_number() OVER (PARTITION BY visited ORDER BY visits DESC, person_id) = 1
)
SELECT person_id AS account_id, email, country_code, coalesce(visits, 0) AS trips
FROM (SELECT DISTINCT country_code FROM lookups WHERE kind = 'town')
LEFT JOIN winners ON visited IS NOT DISTINCT FROM country_code
ORDER BY 4 DESC, account_id NULLS FIRST, country_code NULLS FIRST
