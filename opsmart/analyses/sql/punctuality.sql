SELECT
    airline_id,
    count(*) FILTER (status = 'Departing') AS departing,
    count(*) FILTER (status = 'Delayed') AS delayed,
    count(*) FILTER (status = 'Arrived') AS arrived,
    count(*) FILTER (status = 'Cancelled') AS cancelled,
    count(*) - departing - delayed - arrived - cancelled AS other
FROM flights
WHERE airline_id IN (SELECT lookup_id FROM lookups WHERE kind = 'airline')
GROUP BY ALL
