SELECT dayofyear(arrival_date)::INTEGER AS day_of_year, count(*) AS arrivals
FROM trips
WHERE cancel_date IS NULL
GROUP BY ALL
