SELECT category.name AS category_name, count(*) AS employees_number
FROM lookups category
JOIN people ON department_id = category.parent_id AND people.kind = 'employee'
WHERE category.kind = 'category' AND department_id IN (SELECT lookup_id FROM lookups WHERE kind = 'department')
GROUP BY ALL
ORDER BY category_name NULLS FIRST
