SELECT category_id, year(open_date)::INTEGER AS year, count(*) AS issues FROM issue_reports GROUP BY ALL
