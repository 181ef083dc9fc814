SELECT flight_id, if(status = 'Departing' AND arrival_time < DATE '2017-04-24', 'Arrived', status) AS status
FROM flights
