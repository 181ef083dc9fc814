SELECT seat_class, (((sum(price) * 1000000)::BIGINT // count(*)) * 0.000001)::DECIMAL(18, 6) AS mean_fare
FROM (SELECT DISTINCT * FROM tickets)
GROUP BY ALL
