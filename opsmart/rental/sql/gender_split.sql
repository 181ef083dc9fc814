WITH hires AS (
    SELECT rentals.town_id, gender FROM rentals JOIN people ON person_id = client_id AND kind = 'customer'
)
SELECT
    name AS town,
    100 * nullif(count(*) FILTER (gender = 'M' AND name IS NOT NULL), 0) // count(town_id) AS male_percentage,
    100 * nullif(count(*) FILTER (gender = 'F' AND name IS NOT NULL), 0) // count(town_id) AS female_percentage
FROM lookups
LEFT JOIN hires ON town_id = lookup_id
WHERE kind = 'town'
GROUP BY name
