SELECT
    trip_id,
    hotel.name AS hotel_name,
    room.room_type,
    if(cancel_date IS NULL, room.price + coalesce(hotel.base_rate, 0), 0)::DECIMAL(15, 2) AS revenue
FROM trips
JOIN assets room ON room.asset_id = room_id AND room.kind = 'room'
JOIN assets hotel ON hotel.asset_id = room.site_id AND hotel.kind = 'hotel'
ORDER BY room.room_type NULLS FIRST, trip_id
