WITH existing AS (
    SELECT lookup_id AS distributor_id, name, parent_id AS country_id FROM lookups WHERE kind = 'distributor'
)
SELECT * FROM existing
UNION ALL
SELECT (SELECT coalesce(max(lookup_id), 0) FROM lookups) + row_number() OVER (ORDER BY line), name, NULL
FROM (VALUES (1, 'Orvane Mills'), (2, 'Teskil Foods'), (3, 'Brunmora Trading')) listed (line, name)
ANTI JOIN existing USING (name)
