SELECT
    rental_id,
    client_id AS customer_id,
    (return_date::DATE - collection_date::DATE)::INTEGER AS days,
    (((bill::DECIMAL(28, 2) * 1000000)::HUGEINT // nullif(days, 0))::BIGINT * 0.000001)::DECIMAL(18, 6)
        AS daily_rate
FROM rentals
