SELECT DISTINCT category_id, name
FROM issue_reports
JOIN lookups ON lookup_id = category_id AND lookups.kind = 'category'
JOIN people ON person_id = user_id AND people.kind = 'customer'
WHERE dayofyear(open_date) = dayofyear(birth_date)
ORDER BY name NULLS FIRST, category_id
