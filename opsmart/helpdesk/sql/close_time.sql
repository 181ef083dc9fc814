SELECT department.name AS department_name, coalesce((sum(span) // count(span))::VARCHAR, 'no info') AS average_duration
FROM (SELECT category_id, close_date::DATE - open_date::DATE AS span FROM issue_reports)
JOIN lookups category ON category.lookup_id = category_id AND category.kind = 'category'
JOIN lookups department ON department.lookup_id = category.parent_id AND department.kind = 'department'
GROUP BY ALL
ORDER BY department_name NULLS FIRST
