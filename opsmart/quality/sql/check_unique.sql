WITH held (rule, value, id) AS (
    SELECT 'product.name', name, asset_id FROM assets WHERE kind = 'product'
    UNION ALL
    SELECT 'customer.username', username, person_id FROM people WHERE kind = 'customer'
    UNION ALL
    SELECT kind || '.name', name, lookup_id
    FROM lookups
    WHERE kind IN ('country', 'distributor', 'vendor', 'appliance')
)
SELECT rule, value, count(*) AS n, min(id) AS first_id FROM held GROUP BY rule, value HAVING n > 1
