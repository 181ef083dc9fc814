WITH issues AS (
    SELECT
        department.name AS department_name,
        category.name AS category_name,
        count(*) OVER (PARTITION BY department.lookup_id) AS total
    FROM issue_reports
    JOIN lookups category ON category.lookup_id = category_id AND category.kind = 'category'
    JOIN lookups department ON department.lookup_id = category.parent_id AND department.kind = 'department'
)
SELECT department_name, category_name, (1000 * count(*) // total + 5) // 10 AS percentage
FROM issues
GROUP BY department_name, category_name, total
HAVING 100 * count(*) >= total
ORDER BY ALL NULLS FIRST
