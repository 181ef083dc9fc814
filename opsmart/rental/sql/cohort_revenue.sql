SELECT
    CASE year(birth_date) // 10 WHEN 197 THEN '70''s' WHEN 198 THEN '80''s' WHEN 199 THEN '90''s' ELSE 'Others' END
        AS age_group,
    sum(bill)::DECIMAL(38, 2) AS revenue,
    sum(total_mileage)::BIGINT // count(total_mileage) AS average_mileage
FROM rentals
JOIN people ON person_id = client_id AND kind = 'customer'
GROUP BY ALL
ORDER BY age_group
