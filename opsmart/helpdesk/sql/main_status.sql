WITH counts AS (
    SELECT
        category.name AS category_name,
        count(*) AS reports_number,
        count(*) FILTER (status.name = 'waiting') AS waiting
    FROM issue_reports
    JOIN lookups category ON category.lookup_id = category_id AND category.kind = 'category'
    JOIN lookups status ON status.lookup_id = status_id AND status.kind = 'status'
    WHERE status.name IN ('waiting', 'in progress')
    GROUP BY 1
)
SELECT
    category_name,
    reports_number,
    CASE sign(2 * waiting - reports_number) WHEN 1 THEN 'waiting' WHEN -1 THEN 'in progress' ELSE 'equal' END
        AS main_status
FROM counts
ORDER BY category_name NULLS FIRST
