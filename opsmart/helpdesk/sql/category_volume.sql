SELECT name AS category_name, count(*) AS reports_numbers
FROM issue_reports
JOIN lookups ON lookup_id = category_id AND kind = 'category'
GROUP BY ALL
ORDER BY reports_numbers DESC, category_name NULLS FIRST
