SELECT DISTINCT ticket_id, concat('Flight ', flight_id, ', seat ', seat, ', class ', seat_class) AS label
FROM tickets
