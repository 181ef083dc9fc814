SELECT lookup_id AS town_id, name
FROM lookups
WHERE kind = 'town' AND country_code = 'BG'
ORDER BY name NULLS FIRST, town_id
