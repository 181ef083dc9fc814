SELECT DISTINCT user_id, username
FROM issue_reports
JOIN lookups ON lookup_id = category_id AND lookups.kind = 'category'
JOIN people ON person_id = user_id AND people.kind = 'customer'
WHERE category_id::VARCHAR IN (username[1], username[-1])
ORDER BY username, user_id
