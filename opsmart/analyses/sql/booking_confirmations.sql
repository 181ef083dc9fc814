SELECT trip_id, arrival_date::VARCHAR AS iso_arrival, strftime(arrival_date, '%m-%d-%Y') AS us_arrival FROM trips
