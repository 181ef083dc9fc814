SELECT
    trip_id,
    (coalesce(hotel.base_rate, 0) + room.price * (return_date - arrival_date))::DECIMAL(38, 2) AS quote,
    (room.price * (return_date - arrival_date - 1))::DECIMAL(38, 2) AS increase
FROM trips
JOIN assets room ON room.asset_id = room_id AND room.kind = 'room'
JOIN assets hotel ON hotel.asset_id = room.site_id AND hotel.kind = 'hotel'
