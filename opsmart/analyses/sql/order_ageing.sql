SELECT ((DATE '2017-04-23' - issue_date + dayofweek(issue_date)) // 7)::INTEGER AS weeks, count(*) AS orders
FROM repair_orders
WHERE NOT delivered AND issue_date IS NOT NULL
GROUP BY ALL
