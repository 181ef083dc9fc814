SELECT country.name AS country_name, distributor.name AS distributor_name
FROM assets ingredient
JOIN lookups distributor ON distributor.lookup_id = ingredient.supplier_id AND distributor.kind = 'distributor'
JOIN lookups country ON country.lookup_id = distributor.parent_id AND country.kind = 'country'
WHERE ingredient.kind = 'ingredient'
GROUP BY 1, 2
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY country.name)
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
