SELECT town.name AS town_name, count(*) AS offices_number
FROM assets office
JOIN lookups town ON town.lookup_id = office.town_id AND town.kind = 'town'
WHERE office.kind = 'office'
GROUP BY ALL
ORDER BY offices_number DESC, town_name NULLS FIRST
