WITH calls AS (
    SELECT DISTINCT seq, site_id, on_date, quantity FROM requests WHERE kind = 'find_room'
),
offers AS (
    SELECT
        seq,
        room.asset_id AS room_id,
        format(
            'Room {}: {} ({} beds) - ${}',
            room.asset_id,
            coalesce(room.room_type, ''),
            room.beds,
            coalesce(((hotel.base_rate + room.price)::DECIMAL(28, 2) * quantity)::VARCHAR, '')
        ) AS offer
    FROM calls
    JOIN assets room ON room.site_id = calls.site_id AND room.beds >= quantity AND room.kind = 'room'
    LEFT JOIN assets hotel ON hotel.asset_id = calls.site_id AND hotel.kind = 'hotel'
    ANTI JOIN trips
        ON trips.room_id = room.asset_id AND cancel_date IS NULL AND on_date BETWEEN arrival_date AND return_date
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY room.price DESC NULLS LAST, room.asset_id) = 1
)
SELECT seq, room_id, coalesce(offer, 'No rooms available') AS answer FROM calls LEFT JOIN offers USING (seq)
