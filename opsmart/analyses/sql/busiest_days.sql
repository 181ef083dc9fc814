SELECT departure_time::DATE AS day, count(*) AS departures
FROM flights
GROUP BY 1
QUALIFY count(*) = max(count(*)) OVER ()
