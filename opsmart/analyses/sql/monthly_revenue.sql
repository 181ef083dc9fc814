SELECT
    town_id,
    date_trunc('month', collection_date)::DATE AS month,
    count(*) AS rentals,
    coalesce(sum(bill), 0)::DECIMAL(38, 2) AS revenue
FROM rentals
GROUP BY ALL
