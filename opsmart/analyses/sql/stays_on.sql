SELECT trip_id, room_id, arrival_date, return_date
FROM trips
WHERE cancel_date IS NULL AND arrival_date <= DATE '2017-04-24' AND return_date >= DATE '2017-04-24'
